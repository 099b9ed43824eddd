WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT store_id, max(store_name) AS store_name, max(store_size_category) AS store_size_category, product_id, max(product_name) AS product_name, strftime(sale_day, '%Y-%m') AS year_month,
  CAST(sum(quantity_sold) AS BIGINT) AS units_sold
FROM s JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE product_id IN ('PRD0075', 'PRD0077', 'PRD0157', 'PRD0159') GROUP BY ALL
