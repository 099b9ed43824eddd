WITH sh AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_updated_at DESC) = 1)
SELECT shipment_id, warehouse_name, store_name, store_size_category, product_name, quantity,
  (CASE WHEN regexp_full_match(substr(shipment_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(shipment_date,1,10), '%Y-%m-%d')::DATE END) AS shipment_date, (CASE WHEN regexp_full_match(substr(received_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(received_date,1,10), '%Y-%m-%d')::DATE END) AS received_date, shipment_status,
  CASE WHEN (CASE WHEN regexp_full_match(substr(received_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(received_date,1,10), '%Y-%m-%d')::DATE END) IS NULL THEN CAST(DATE '2026-03-26' - (CASE WHEN regexp_full_match(substr(shipment_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(shipment_date,1,10), '%Y-%m-%d')::DATE END) AS BIGINT) END AS days_in_transit
FROM sh JOIN warehouses USING (warehouse_id) JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE warehouse_id = 'WH002' AND store_id IN ('ST003', 'ST004')
  AND shipment_status IN ('In Transit', 'Partially Received')
