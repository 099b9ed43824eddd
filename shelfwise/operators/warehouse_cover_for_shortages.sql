WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), wh AS (SELECT DISTINCT ON (warehouse_inventory_id) * FROM warehouse_inventory)
SELECT i.inventory_id, w.warehouse_inventory_id, p.product_name, c.category_name, wa.warehouse_name,
  wa.location AS wh_location, w.quantity_on_hand AS warehouse_stock, st.store_name, st.store_size_category,
  i.quantity AS store_stock, i.reorder_level,
  CASE WHEN i.quantity < i.min_stock_level THEN 'CRITICAL' ELSE 'BELOW REORDER' END AS store_status
FROM inv i JOIN wh w ON w.product_id = i.product_id JOIN stores st ON st.store_id = i.store_id
JOIN products p ON p.product_id = i.product_id JOIN categories c ON c.category_id = p.category_id
JOIN warehouses wa ON wa.warehouse_id = w.warehouse_id
WHERE i.store_id IN ('ST003', 'ST004') AND i.quantity < i.reorder_level AND w.warehouse_id = 'WH002'
  AND w.quantity_on_hand > 500
ORDER BY warehouse_stock DESC, store_stock, i.inventory_id, w.warehouse_inventory_id LIMIT 20
