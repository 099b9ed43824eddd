WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)),
v AS (SELECT store_id, product_id, sum(quantity_sold) AS u FROM s
      WHERE sale_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL),
w AS (SELECT i.inventory_id, i.store_id, st.store_name, st.region, i.product_id, p.product_name, p.shelf_life_months,
        i.quantity, i.expiry, p.unit_price, coalesce(CAST(v.u AS DOUBLE) / 12.0, 0.0) AS vel,
        CAST(i.expiry - DATE '2026-03-26' AS DOUBLE) / 30.0 AS m
      FROM inv i JOIN stores st ON st.store_id = i.store_id JOIN products p ON p.product_id = i.product_id
      JOIN categories c ON c.category_id = p.category_id
      LEFT JOIN v ON v.store_id = i.store_id AND v.product_id = i.product_id
      WHERE c.category_name = 'Skincare' AND i.quantity > 20
        AND i.expiry BETWEEN DATE '2026-03-26' AND DATE '2026-03-26' + INTERVAL 180 DAY)
SELECT inventory_id, store_id, store_name, region, product_id, product_name, shelf_life_months,
  quantity AS stock_on_hand, round(vel, 1) AS avg_monthly_sales, round(m, 1) AS months_to_expiry, expiry AS expiry_date,
  CAST(greatest(0, trunc(quantity - vel * m)) AS BIGINT) AS estimated_units_expiring,
  round(unit_price * greatest(0.0, quantity - vel * m), 2) AS estimated_write_off_value
FROM w
