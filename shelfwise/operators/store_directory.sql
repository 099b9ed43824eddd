SELECT store_id, store_name, city, region, store_size_category FROM stores
