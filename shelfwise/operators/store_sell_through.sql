WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)),
st AS (SELECT store_id, sum(quantity) AS total_stock FROM inv GROUP BY store_id),
so AS (SELECT store_id, sum(quantity_sold) AS units FROM s GROUP BY store_id)
SELECT store_id, store_name, store_size_category, CAST(total_stock AS BIGINT) AS total_stock,
  CAST(coalesce(units, 0) AS BIGINT) AS total_units_sold, (round(CAST(coalesce(units, 0) AS DOUBLE) * 1000 / NULLIF(CAST(total_stock AS DOUBLE), 0)) / 1000 + 0.0) AS sell_through_ratio
FROM stores LEFT JOIN st USING (store_id) LEFT JOIN so USING (store_id)
