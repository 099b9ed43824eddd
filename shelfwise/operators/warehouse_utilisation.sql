WITH wh AS (SELECT DISTINCT ON (warehouse_inventory_id) * FROM warehouse_inventory),
w AS (SELECT warehouse_id, max(capacity_units) AS capacity_units FROM warehouses GROUP BY ALL),
u AS (SELECT warehouse_id, sum(quantity_on_hand) AS units,
        count(DISTINCT product_id) FILTER (WHERE quantity_on_hand > 0) AS products FROM wh GROUP BY ALL)
SELECT warehouse_id, capacity_units, CAST(coalesce(units, 0) AS BIGINT) AS units_on_hand,
  CAST(coalesce(products, 0) AS BIGINT) AS products, (round(CAST(coalesce(units, 0) AS DOUBLE) * 10000 / NULLIF(CAST(capacity_units AS DOUBLE), 0)) / 10000 + 0.0) AS utilisation
FROM w LEFT JOIN u USING (warehouse_id)
