WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT store_id, category_name, strftime(sale_day, '%Y-%m') AS year_month, CAST(sum(quantity_sold) AS BIGINT) AS units,
  (CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100) AS revenue, CAST(count(*) AS BIGINT) AS transactions
FROM s JOIN products USING (product_id) JOIN categories USING (category_id) WHERE store_id IS NOT NULL GROUP BY ALL
