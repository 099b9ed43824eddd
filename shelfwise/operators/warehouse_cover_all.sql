WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id), wh AS (SELECT DISTINCT ON (warehouse_inventory_id) * FROM warehouse_inventory),
ws AS (SELECT warehouse_id, product_id, sum(quantity_on_hand) AS q FROM wh GROUP BY ALL)
SELECT pos.store_id, pos.product_id, ws.warehouse_id, CAST(quantity AS BIGINT) AS quantity, reorder_level,
  CAST(reorder_level - quantity AS BIGINT) AS need, CAST(ws.q AS BIGINT) AS warehouse_stock,
  CASE WHEN quantity < min_stock_level THEN 'CRITICAL' ELSE 'BELOW REORDER' END AS status
FROM pos JOIN ws ON ws.product_id = pos.product_id WHERE quantity < reorder_level AND ws.q > 500
