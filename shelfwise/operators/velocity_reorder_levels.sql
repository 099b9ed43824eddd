WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id),
v AS (SELECT store_id, product_id, sum(quantity_sold) AS u FROM s
      WHERE sale_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL)
SELECT pos.store_id, store_size_category, pos.product_id, CAST(coalesce(u, 0) AS BIGINT) AS units_year,
  CAST(reorder_level AS BIGINT) AS reorder_level,
  CAST(greatest(1, ceil(coalesce(u, 0) * 2 / 12)) AS BIGINT) AS proposed_reorder_level,
  CAST(greatest(1, ceil(coalesce(u, 0) * 2 / 12)) - reorder_level AS BIGINT) AS change
FROM pos JOIN (SELECT store_id, max(store_size_category) AS store_size_category FROM stores GROUP BY store_id) st ON st.store_id = pos.store_id
LEFT JOIN v ON v.store_id = pos.store_id AND v.product_id = pos.product_id
