WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
g AS (SELECT store_size_category, CAST(isodow(sale_day) AS INTEGER) AS weekday, count(*) AS transactions,
        sum(quantity_sold) AS units, sum(CAST(round(total_amount * 100) AS BIGINT)) AS rp
      FROM s JOIN stores USING (store_id) WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT store_size_category, weekday, CAST(transactions AS BIGINT) AS transactions, CAST(units AS BIGINT) AS units,
  (CAST(rp AS DOUBLE) / 100) AS revenue,
  (round(CAST(units AS DOUBLE) * 10000 / NULLIF(CAST(sum(units) OVER (PARTITION BY store_size_category) AS DOUBLE), 0)) / 10000 + 0.0) AS unit_share
FROM g
