SELECT 'products' AS table_name, 'category_id' AS key_name, category_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'products' AS table_name, 'brand_id' AS key_name, brand_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM products WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL) GROUP BY brand_id
UNION ALL
SELECT 'store_sales' AS table_name, 'store_id' AS key_name, store_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM store_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'store_inventory' AS table_name, 'store_id' AS key_name, store_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM store_inventory WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'shipments' AS table_name, 'store_id' AS key_name, store_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM shipments WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'store_sales' AS table_name, 'product_id' AS key_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM store_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'store_inventory' AS table_name, 'product_id' AS key_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM store_inventory WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'shipments' AS table_name, 'product_id' AS key_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM shipments WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'warehouse_inventory' AS table_name, 'product_id' AS key_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM warehouse_inventory WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'shipments' AS table_name, 'warehouse_id' AS key_name, warehouse_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM shipments WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL) GROUP BY warehouse_id
UNION ALL
SELECT 'warehouse_inventory' AS table_name, 'warehouse_id' AS key_name, warehouse_id AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM warehouse_inventory WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL) GROUP BY warehouse_id
