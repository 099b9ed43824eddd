WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT store_size_category, product_id, product_name,
  (round(CAST(sum(CAST(round(discount * 100) AS BIGINT)) AS DOUBLE) * 1000 / NULLIF(CAST(count(discount) * 100 AS DOUBLE), 0)) / 1000 + 0.0) AS avg_discount,
  (round(CAST(sum(CAST(round(s.unit_price * 100) AS BIGINT)) AS DOUBLE) * 100 / NULLIF(CAST(count(s.unit_price) * 100 AS DOUBLE), 0)) / 100 + 0.0) AS avg_selling_price,
  (round(CAST(sum(quantity_sold) AS DOUBLE) * 100 / NULLIF(CAST(count(quantity_sold) AS DOUBLE), 0)) / 100 + 0.0) AS avg_units_per_transaction,
  CAST(count(*) AS BIGINT) AS num_transactions
FROM s JOIN stores USING (store_id) JOIN products p USING (product_id)
WHERE product_id IN ('PRD0174', 'PRD0170', 'PRD0072') AND store_id IN ('ST001', 'ST003', 'ST006', 'ST007', 'ST008')
GROUP BY store_size_category, product_id, product_name
