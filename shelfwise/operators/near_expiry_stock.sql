WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory))
SELECT inventory_id, store_id, store_name, store_size_category, region, product_id, product_name, category_name,
  shelf_life_months, quantity, expiry AS expiry_date, CAST(expiry - DATE '2026-03-26' AS BIGINT) AS days_to_expiry
FROM inv JOIN stores USING (store_id) JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE expiry BETWEEN DATE '2026-03-26' AND DATE '2026-03-26' + INTERVAL 180 DAY AND quantity > 30
