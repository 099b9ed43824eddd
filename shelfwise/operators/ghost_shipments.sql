WITH sh AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_updated_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id), wh AS (SELECT DISTINCT ON (warehouse_inventory_id) * FROM warehouse_inventory),
g AS (SELECT shipment_id, warehouse_id, store_id, product_id, coalesce(quantity, 0) AS qty,
        (CASE WHEN regexp_full_match(substr(shipment_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(shipment_date,1,10), '%Y-%m-%d')::DATE END) AS sd FROM sh
      WHERE shipment_status = 'In Transit' AND (CASE WHEN regexp_full_match(substr(received_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(received_date,1,10), '%Y-%m-%d')::DATE END) IS NULL
        AND (CASE WHEN regexp_full_match(substr(shipment_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(shipment_date,1,10), '%Y-%m-%d')::DATE END) <= DATE '2026-03-26' - INTERVAL 30 DAY),
gp AS (SELECT store_id, product_id, sum(qty) AS gq FROM g GROUP BY ALL),
ws AS (SELECT warehouse_id, product_id, sum(quantity_on_hand) AS q FROM wh GROUP BY ALL)
SELECT g.shipment_id, g.warehouse_id, g.store_id, g.product_id, CAST(g.qty AS BIGINT) AS quantity, g.sd AS shipment_date,
  CAST(DATE '2026-03-26' - g.sd AS BIGINT) AS age_days,
  coalesce(pos.quantity < pos.reorder_level AND pos.quantity + gp.gq >= pos.reorder_level, false) AS blocks_reorder,
  sum(g.qty) OVER (PARTITION BY g.warehouse_id, g.product_id ORDER BY g.sd, g.shipment_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= coalesce(ws.q, 0) AS can_replace
FROM g LEFT JOIN pos ON pos.store_id = g.store_id AND pos.product_id = g.product_id
LEFT JOIN gp ON gp.store_id = g.store_id AND gp.product_id = g.product_id
LEFT JOIN ws ON ws.warehouse_id = g.warehouse_id AND ws.product_id = g.product_id
