WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT store_id, product_id, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(quantity_sold) AS BIGINT) AS units,
  (CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100) AS revenue, min(sale_day) AS first_sale, max(sale_day) AS last_sale
FROM s WHERE store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)
  AND NOT EXISTS (SELECT 1 FROM store_inventory i WHERE i.store_id = s.store_id AND i.product_id = s.product_id)
GROUP BY ALL
