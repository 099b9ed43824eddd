WITH inv AS (SELECT *, (CASE WHEN regexp_full_match(substr(expiry_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(expiry_date,1,10), '%Y-%m-%d')::DATE END) AS expiry FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)), pos AS (SELECT store_id, product_id, sum(quantity) AS quantity, max(reorder_level) AS reorder_level, max(min_stock_level) AS min_stock_level FROM inv WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id), wh AS (SELECT DISTINCT ON (warehouse_inventory_id) * FROM warehouse_inventory),
sup AS (SELECT product_id, warehouse_id, q, sum(q) OVER (PARTITION BY product_id ORDER BY warehouse_id) AS e
        FROM (SELECT warehouse_id, product_id, sum(quantity_on_hand) AS q FROM wh GROUP BY ALL)
        WHERE q > 0 AND warehouse_id IS NOT NULL),
dem AS (SELECT product_id, store_id, need, sum(need) OVER (PARTITION BY product_id
          ORDER BY crit DESC, need DESC, store_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
        FROM (SELECT product_id, store_id, reorder_level - quantity AS need,
                coalesce(quantity < min_stock_level, false) AS crit FROM pos WHERE quantity < reorder_level))
SELECT s.product_id, s.warehouse_id, d.store_id,
  CAST(least(s.e, d.e) - greatest(s.e - s.q, d.e - d.need) AS BIGINT) AS units
FROM sup s JOIN dem d ON s.product_id = d.product_id AND s.e - s.q < d.e AND d.e - d.need < s.e
