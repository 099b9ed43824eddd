WITH s AS (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
b AS (SELECT DISTINCT basket_id, product_id FROM s JOIN sale_baskets USING (sale_id) WHERE quantity_sold > 0 AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y USING (basket_id)
      WHERE x.product_id <> y.product_id GROUP BY ALL)
SELECT a, b, na.n, p.n, p.n / na.n, p.n::DOUBLE * (SELECT count(DISTINCT basket_id) FROM b) / (na.n::DOUBLE * nb.n)
FROM p JOIN n na ON a = na.product_id JOIN n nb ON b = nb.product_id
