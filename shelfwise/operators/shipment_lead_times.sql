WITH sh AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_updated_at DESC) = 1), l AS (SELECT warehouse_id, store_id, (CASE WHEN regexp_full_match(substr(received_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(received_date,1,10), '%Y-%m-%d')::DATE END) - (CASE WHEN regexp_full_match(substr(shipment_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(shipment_date,1,10), '%Y-%m-%d')::DATE END) AS lead FROM sh
  WHERE lower(trim(shipment_status)) IN ('received', 'partially received')
    AND (CASE WHEN regexp_full_match(substr(received_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(received_date,1,10), '%Y-%m-%d')::DATE END) >= (CASE WHEN regexp_full_match(substr(shipment_date,1,10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(shipment_date,1,10), '%Y-%m-%d')::DATE END))
SELECT warehouse_id, store_id, CAST(count(*) AS BIGINT) AS shipments, (round(CAST(sum(lead) AS DOUBLE) * 100 / NULLIF(CAST(count(*) AS DOUBLE), 0)) / 100 + 0.0) AS avg_lead_days,
  CAST(min(lead) AS BIGINT) AS min_lead_days, CAST(max(lead) AS BIGINT) AS max_lead_days FROM l GROUP BY ALL
