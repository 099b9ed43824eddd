WITH s AS (SELECT *, (CASE WHEN regexp_full_match(substr(sale_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(sale_date,1,10), '%Y-%m-%d')::DATE END) AS sale_day FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1), inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id),
st AS (SELECT store_id, product_id FROM pos WHERE quantity > 0),
se AS (SELECT DISTINCT store_id, product_id FROM s WHERE sale_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
       AND quantity_sold > 0 AND store_id IS NOT NULL)
SELECT p.product_id,
  CAST((SELECT count(*) FROM st WHERE st.product_id = p.product_id) AS BIGINT) AS stores_stocking,
  CAST((SELECT count(*) FROM se WHERE se.product_id = p.product_id) AS BIGINT) AS stores_selling,
  CAST((SELECT count(*) FROM st WHERE st.product_id = p.product_id AND NOT EXISTS
        (SELECT 1 FROM se WHERE se.store_id = st.store_id AND se.product_id = st.product_id)) AS BIGINT) AS stocked_not_selling
FROM (SELECT DISTINCT product_id FROM products) p
