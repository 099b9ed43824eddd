WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory))
SELECT inventory_id, store_id, store_name, region, product_id, product_name, quantity AS stock_on_hand,
  min_stock_level, reorder_level,
  CASE WHEN quantity < min_stock_level THEN 'CRITICAL SHORTAGE' WHEN quantity < reorder_level THEN 'BELOW REORDER'
       ELSE 'OK' END AS status
FROM inv JOIN stores USING (store_id) JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE store_id IN ('ST012', 'ST013') AND product_id IN ('PRD0137', 'PRD0139', 'PRD0052', 'PRD0145')
