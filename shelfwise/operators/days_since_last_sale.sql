WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id),
l AS (SELECT store_id, product_id, max(sale_day) AS d FROM s WHERE quantity_sold > 0 GROUP BY ALL)
SELECT pos.store_id, pos.product_id, CAST(quantity AS BIGINT) AS quantity, d AS last_sale_date,
  CAST(DATE '2026-03-26' - d AS BIGINT) AS days_since_last_sale, d IS NULL AS never_sold
FROM pos LEFT JOIN l ON l.store_id = pos.store_id AND l.product_id = pos.product_id
