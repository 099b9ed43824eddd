WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id),
so AS (SELECT store_id, product_id, sum(quantity_sold) AS u FROM s GROUP BY ALL)
SELECT pos.store_id, store_size_category, pos.product_id, CAST(quantity AS BIGINT) AS quantity,
  CAST(coalesce(u, 0) AS BIGINT) AS units_sold,
  CASE WHEN quantity < min_stock_level THEN 'CRITICAL' WHEN quantity < reorder_level THEN 'LOW'
       WHEN quantity > 3 * reorder_level THEN 'EXCESS' ELSE 'OK' END AS stock_status,
  (CAST(quantity * (CAST(round(unit_price * 100) AS BIGINT) - CAST(round(cost_price * 100) AS BIGINT)) AS DOUBLE) / 100) AS margin_tied_up
FROM pos JOIN (SELECT store_id, max(store_size_category) AS store_size_category FROM stores GROUP BY store_id) st ON st.store_id = pos.store_id JOIN products p ON p.product_id = pos.product_id
LEFT JOIN so ON so.store_id = pos.store_id AND so.product_id = pos.product_id
WHERE pos.product_id IN ('PRD0075', 'PRD0077', 'PRD0157', 'PRD0159')
