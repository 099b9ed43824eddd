WITH s AS (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
h AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_updated_at DESC) = 1),
m AS (SELECT store_id, product_id, try_cast(substr(sale_date, 1, 10) AS DATE) AS d, quantity_sold AS sold, 0 AS got FROM s
      UNION ALL SELECT store_id, product_id, try_cast(substr(received_date, 1, 10) AS DATE), 0, quantity FROM h
      WHERE lower(trim(shipment_status)) IN ('received', 'partially received')),
n AS (SELECT store_id, product_id, d, coalesce(sum(sold), 0) AS sold, coalesce(sum(got), 0) AS got FROM m GROUP BY ALL),
p AS (SELECT store_id, product_id, coalesce(sum(quantity), 0) AS stock FROM (SELECT DISTINCT * FROM store_inventory)
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
g AS (SELECT *, unnest(generate_series(DATE '2025-03-27', DATE '2026-03-26', INTERVAL 1 DAY))::DATE AS d FROM p),
t AS (SELECT g.store_id, g.product_id, coalesce(sold, 0) AS sold,
             stock + coalesce(sum(coalesce(sold, 0) - coalesce(got, 0)) OVER (PARTITION BY g.store_id, g.product_id ORDER BY g.d DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ending
      FROM g LEFT JOIN n ON g.store_id = n.store_id AND g.product_id = n.product_id AND g.d = n.d),
a AS (SELECT store_id, product_id, count(*) FILTER (ending <= 0) AS e, count(*) FILTER (ending > 0) AS k,
             coalesce(sum(sold) FILTER (ending <= 0), 0) AS se, coalesce(sum(sold) FILTER (ending > 0), 0) AS sk FROM t GROUP BY ALL),
l AS (SELECT *, CASE WHEN k > 0 THEN greatest(0, sk * e - se * k)::DOUBLE / k END AS lost FROM a)
SELECT store_id, product_id, e, lost, lost * unit_price FROM l LEFT JOIN products USING (product_id)
