SELECT inventory_id, store_id, product_id, (CASE WHEN regexp_full_match(substr(last_updated,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_updated,1,10), '%Y-%m-%d')::DATE END) AS last_updated,
  CAST(DATE '2026-03-26' - (CASE WHEN regexp_full_match(substr(last_updated,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_updated,1,10), '%Y-%m-%d')::DATE END) AS BIGINT) AS days_stale
FROM (SELECT DISTINCT ON (inventory_id) * FROM store_inventory)
WHERE (CASE WHEN regexp_full_match(substr(last_updated,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_updated,1,10), '%Y-%m-%d')::DATE END) IS NULL OR (CASE WHEN regexp_full_match(substr(last_updated,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_updated,1,10), '%Y-%m-%d')::DATE END) < DATE '2026-03-26' - INTERVAL 30 DAY
