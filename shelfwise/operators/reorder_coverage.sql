WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)),
v AS (SELECT store_id, product_id, sum(quantity_sold) AS u FROM s
      WHERE sale_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL)
SELECT i.store_id, store_name, store_size_category,
  (round(CAST(sum(reorder_level) AS DOUBLE) * 10 / NULLIF(CAST(count(reorder_level) AS DOUBLE), 0)) / 10 + 0.0) AS avg_reorder_level,
  (round(CAST(sum(coalesce(u, 0)) AS DOUBLE) * 100 / NULLIF(CAST(count(*) * 12 AS DOUBLE), 0)) / 100 + 0.0) AS avg_monthly_sales_per_sku,
  (round(CAST(CAST(sum(reorder_level) AS DOUBLE) * count(*) * 12 AS DOUBLE) * 10 / NULLIF(CAST(CAST(count(reorder_level) AS DOUBLE) * sum(coalesce(u, 0)) AS DOUBLE), 0)) / 10 + 0.0) AS reorder_covers_months
FROM inv i JOIN stores st ON st.store_id = i.store_id
LEFT JOIN v ON v.store_id = i.store_id AND v.product_id = i.product_id
GROUP BY i.store_id, store_name, store_size_category
