WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory))
SELECT inventory_id, store_id, store_name, store_size_category, product_id, product_name, unit_price,
  quantity AS stock_on_hand, reorder_level, min_stock_level,
  CASE WHEN quantity < min_stock_level THEN 'CRITICAL' WHEN quantity < reorder_level THEN 'LOW'
       WHEN quantity > 3 * reorder_level THEN 'EXCESS' ELSE 'OK' END AS stock_status
FROM inv JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE product_id IN ('PRD0075', 'PRD0077', 'PRD0157', 'PRD0159')
