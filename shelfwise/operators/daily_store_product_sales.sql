WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT store_id, product_id, sale_day AS sale_date, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(quantity_sold) AS BIGINT) AS units,
  (CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100) AS revenue,
  CAST(sum(CASE WHEN discount > 0 THEN quantity_sold END) AS BIGINT) AS discounted_units
FROM s WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL
