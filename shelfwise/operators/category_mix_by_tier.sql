WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)),
u AS (SELECT store_size_category, category_name, sum(quantity_sold) AS units_sold, NULL::BIGINT AS stock
      FROM s JOIN stores USING (store_id) JOIN products USING (product_id) JOIN categories USING (category_id) GROUP BY ALL
      UNION ALL
      SELECT store_size_category, category_name, NULL, sum(quantity)
      FROM inv JOIN stores USING (store_id) JOIN products USING (product_id) JOIN categories USING (category_id) GROUP BY ALL),
g AS (SELECT store_size_category, category_name, coalesce(sum(units_sold), 0) AS units_sold, coalesce(sum(stock), 0) AS stock
      FROM u GROUP BY ALL)
SELECT store_size_category, category_name, CAST(units_sold AS BIGINT) AS units_sold, CAST(stock AS BIGINT) AS stock,
  (round(CAST(units_sold AS DOUBLE) * 10000 / NULLIF(CAST(sum(units_sold) OVER (PARTITION BY store_size_category) AS DOUBLE), 0)) / 10000 + 0.0) AS sales_share,
  (round(CAST(stock AS DOUBLE) * 10000 / NULLIF(CAST(sum(stock) OVER (PARTITION BY store_size_category) AS DOUBLE), 0)) / 10000 + 0.0) AS stock_share FROM g
