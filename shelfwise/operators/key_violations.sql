SELECT table_name, key_name, key_value, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'categories' AS table_name, 'category_id' AS key_name, category_id AS key_value FROM categories
  UNION ALL SELECT 'brands', 'brand_id', brand_id FROM brands
  UNION ALL SELECT 'products', 'product_id', product_id FROM products
  UNION ALL SELECT 'stores', 'store_id', store_id FROM stores
  UNION ALL SELECT 'warehouses', 'warehouse_id', warehouse_id FROM warehouses
  UNION ALL SELECT 'store_inventory', 'inventory_id', inventory_id FROM store_inventory
  UNION ALL SELECT 'warehouse_inventory', 'warehouse_inventory_id', warehouse_inventory_id FROM warehouse_inventory
  UNION ALL SELECT 'store_sales', 'sale_id', sale_id FROM store_sales
  UNION ALL SELECT 'shipments', 'shipment_id', shipment_id FROM shipments
  UNION ALL SELECT 'store_inventory', 'store_id|product_id', store_id || '|' || product_id FROM store_inventory
  UNION ALL SELECT 'warehouse_inventory', 'warehouse_id|product_id', warehouse_id || '|' || product_id FROM warehouse_inventory
) GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1
