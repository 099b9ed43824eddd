WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT store_id, product_id, CAST(sum(quantity_sold) AS BIGINT) AS units_year,
  (round(CAST(sum(quantity_sold) AS DOUBLE) * 10000 / NULLIF(CAST(12 AS DOUBLE), 0)) / 10000 + 0.0) AS avg_monthly_units
FROM s WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  AND sale_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL
