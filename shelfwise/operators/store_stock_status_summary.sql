WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id),
l AS (SELECT store_id, CASE WHEN quantity < min_stock_level THEN 'CRITICAL' WHEN quantity < reorder_level THEN 'LOW'
        WHEN quantity > 3 * reorder_level THEN 'EXCESS' ELSE 'OK' END AS label FROM pos)
SELECT store_id, store_size_category, CAST(count(*) AS BIGINT) AS positions,
  CAST(count(*) FILTER (WHERE label = 'CRITICAL') AS BIGINT) AS critical,
  CAST(count(*) FILTER (WHERE label = 'LOW') AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE label = 'EXCESS') AS BIGINT) AS excess,
  CAST(count(*) FILTER (WHERE label = 'OK') AS BIGINT) AS ok,
  (round(CAST(count(*) FILTER (WHERE label = 'CRITICAL') AS DOUBLE) * 10000 / NULLIF(CAST(count(*) AS DOUBLE), 0)) / 10000 + 0.0) AS critical_share
FROM l JOIN stores USING (store_id) GROUP BY ALL
