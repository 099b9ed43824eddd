WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory))
SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity, max(reorder_level) AS reorder_level,
  max(min_stock_level) AS min_stock_level, min(expiry) AS expiry_date, CAST(count(*) AS BIGINT) AS row_count
FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
