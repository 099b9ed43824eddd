WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
g AS (SELECT store_size_category, product_id, count(*) FILTER (WHERE discount = 0) AS ft,
        coalesce(sum(quantity_sold) FILTER (WHERE discount = 0), 0) AS fu,
        count(*) FILTER (WHERE discount >= 0.15) AS dt, coalesce(sum(quantity_sold) FILTER (WHERE discount >= 0.15), 0) AS du
      FROM s JOIN stores USING (store_id) JOIN products USING (product_id) GROUP BY ALL)
SELECT store_size_category, product_id, CAST(ft AS BIGINT) AS full_price_transactions, CAST(fu AS BIGINT) AS full_price_units,
  CAST(dt AS BIGINT) AS deep_transactions, CAST(du AS BIGINT) AS deep_units,
  CASE WHEN ft > 0 AND dt > 0 AND du <> 0 THEN (round(CAST(fu * dt AS DOUBLE) * 100 / NULLIF(CAST(ft * du AS DOUBLE), 0)) / 100 + 0.0) END AS units_ratio
FROM g
