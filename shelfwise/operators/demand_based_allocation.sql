WITH s AS (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
x AS (SELECT store_id, product_id, quantity AS stock, 0 AS sold FROM (SELECT DISTINCT * FROM store_inventory)
      UNION ALL SELECT store_id, product_id, 0, quantity_sold FROM s WHERE year(try_cast(substr(sale_date, 1, 10) AS DATE)) = 2025),
p AS (SELECT store_id, product_id, greatest(0, coalesce(sum(stock), 0))::HUGEINT AS stock, greatest(0, coalesce(sum(sold), 0))::HUGEINT AS sold
      FROM x WHERE product_id IS NOT NULL AND store_id IN (SELECT store_id FROM stores) GROUP BY ALL),
t AS (SELECT *, sum(stock) OVER w AS ts, sum(sold) OVER w AS tu FROM p WINDOW w AS (PARTITION BY product_id)),
c AS (SELECT *, CASE WHEN tu > 0 THEN ts::HUGEINT * sold // tu::HUGEINT ELSE stock END AS cut,
             CASE WHEN tu > 0 THEN ts::HUGEINT * sold % tu::HUGEINT ELSE 0 END AS rest FROM t),
f AS (SELECT *, cut + CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY rest DESC, store_id)
                           <= ts - sum(cut) OVER (PARTITION BY product_id) THEN 1 ELSE 0 END AS target FROM c)
SELECT store_id, product_id, stock::BIGINT, sold::BIGINT, target::BIGINT, (target - stock)::BIGINT FROM f WHERE stock > 0 OR target > 0
