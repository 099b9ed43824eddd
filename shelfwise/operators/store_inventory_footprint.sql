WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory))
SELECT store_id, store_name, store_size_category, region,
  CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_skus, CAST(sum(quantity) AS BIGINT) AS total_units_on_hand,
  (round(CAST(sum(quantity) AS DOUBLE) * 10 / NULLIF(CAST(count(quantity) AS DOUBLE), 0)) / 10 + 0.0) AS avg_units_per_sku
FROM inv JOIN stores USING (store_id) GROUP BY store_id, store_name, store_size_category, region
