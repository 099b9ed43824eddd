SELECT sale_id, recorded_at, store_id, product_id, sale_date,
  CASE WHEN store_id IS NULL OR product_id IS NULL THEN 'null_key' WHEN (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) IS NULL THEN 'bad_date'
       WHEN store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'unknown_store'
       WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
       WHEN quantity_sold IS NULL OR quantity_sold = 0 THEN 'bad_quantity' END AS reason
FROM store_sales WHERE reason IS NOT NULL
