SELECT sale_id, store_id, product_id, sale_date, quantity_sold, unit_price, total_amount, discount, recorded_at FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1
