WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT store_id, product_id, sale_day AS sale_date, sum(quantity_sold) AS u FROM s
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL)
SELECT a.store_id, a.product_id, a.sale_date, CAST(a.u AS BIGINT) AS units_day, CAST(sum(b.u) AS BIGINT) AS units_28d
FROM d a JOIN d b ON a.store_id = b.store_id AND a.product_id = b.product_id
  AND b.sale_date BETWEEN a.sale_date - INTERVAL 27 DAY AND a.sale_date
GROUP BY a.store_id, a.product_id, a.sale_date, a.u
