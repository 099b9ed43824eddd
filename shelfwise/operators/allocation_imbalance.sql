WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)),
per AS (SELECT st.store_id, st.tier AS store_size_category, coalesce(k.q, 0) AS stock, coalesce(o.u, 0) AS units_sold
  FROM (SELECT store_id, max(store_size_category) AS tier FROM stores GROUP BY store_id) st
  LEFT JOIN (SELECT store_id, sum(quantity) AS q FROM inv GROUP BY store_id) k ON k.store_id = st.store_id
  LEFT JOIN (SELECT store_id, sum(quantity_sold) AS u FROM s GROUP BY store_id) o ON o.store_id = st.store_id),
t AS (SELECT sum(stock) AS ns, sum(units_sold) AS nu FROM per)
SELECT store_id, store_size_category, CAST(stock AS BIGINT) AS stock, CAST(units_sold AS BIGINT) AS units_sold,
  (round(CAST(units_sold AS DOUBLE) * 1000 / NULLIF(CAST(stock AS DOUBLE), 0)) / 1000 + 0.0) AS sell_through, (round(CAST(stock AS DOUBLE) * 10000 / NULLIF(CAST(ns AS DOUBLE), 0)) / 10000 + 0.0) AS stock_share, (round(CAST(units_sold AS DOUBLE) * 10000 / NULLIF(CAST(nu AS DOUBLE), 0)) / 10000 + 0.0) AS sales_share,
  round(CAST(units_sold AS DOUBLE) / nu - CAST(stock AS DOUBLE) / ns, 4) AS share_gap
FROM per, t
