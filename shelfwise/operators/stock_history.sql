WITH s AS (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
h AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_updated_at DESC) = 1),
m AS (SELECT store_id, product_id, try_cast(substr(sale_date, 1, 10) AS DATE) AS d, quantity_sold AS sold, 0 AS got FROM s
      UNION ALL SELECT store_id, product_id, try_cast(substr(received_date, 1, 10) AS DATE), 0, quantity FROM h
      WHERE lower(trim(shipment_status)) IN ('received', 'partially received')),
p AS (SELECT store_id, product_id, coalesce(sum(quantity), 0) AS stock FROM (SELECT DISTINCT * FROM store_inventory)
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
g AS (SELECT *, last_day(unnest(generate_series(DATE '2025-03-01', DATE '2026-02-01', INTERVAL 1 MONTH))::DATE) AS month_end FROM p)
SELECT g.store_id, g.product_id, month_end,
       coalesce(sum(got) FILTER (date_trunc('month', d) = date_trunc('month', month_end)), 0)::BIGINT,
       coalesce(sum(sold) FILTER (date_trunc('month', d) = date_trunc('month', month_end)), 0)::BIGINT,
       (stock + coalesce(sum(coalesce(sold, 0) - coalesce(got, 0)) FILTER (d > month_end), 0))::BIGINT
FROM g LEFT JOIN m ON g.store_id = m.store_id AND g.product_id = m.product_id AND d <= DATE '2026-03-26'
GROUP BY g.store_id, g.product_id, month_end, stock
