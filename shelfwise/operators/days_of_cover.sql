WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id),
r AS (SELECT store_id, product_id, sum(quantity_sold) AS u FROM s
      WHERE sale_day BETWEEN DATE '2026-03-26' - INTERVAL 90 DAY AND DATE '2026-03-26' - INTERVAL 1 DAY GROUP BY ALL)
SELECT pos.store_id, pos.product_id, CAST(quantity AS BIGINT) AS quantity, CAST(coalesce(u, 0) AS BIGINT) AS units_90,
  (round(CAST(coalesce(u, 0) AS DOUBLE) * 10000 / NULLIF(CAST(90 AS DOUBLE), 0)) / 10000 + 0.0) AS daily_rate,
  CASE WHEN coalesce(u, 0) > 0 THEN (round(CAST(quantity * 90 AS DOUBLE) * 10 / NULLIF(CAST(u AS DOUBLE), 0)) / 10 + 0.0) END AS days_of_cover
FROM pos LEFT JOIN r ON r.store_id = pos.store_id AND r.product_id = pos.product_id
