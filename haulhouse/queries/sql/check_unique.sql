WITH keys (table_name, constraint_name, key) AS (
    SELECT 'vehicle', 'primary_key', vehicle_id::VARCHAR FROM silver_vehicle
    UNION ALL SELECT 'trucks', 'primary_key', truck_id::VARCHAR FROM silver_trucks
    UNION ALL SELECT 'trailers', 'primary_key', trailer_id::VARCHAR FROM silver_trailers
    UNION ALL SELECT 'service_event', 'primary_key', service_event_id::VARCHAR FROM silver_service_event
    UNION ALL SELECT 'driver', 'primary_key', driver_id::VARCHAR FROM silver_driver
    UNION ALL SELECT 'client', 'primary_key', client_id::VARCHAR FROM silver_client
    UNION ALL SELECT 'third_party_carrier', 'primary_key', carrier_id::VARCHAR FROM silver_third_party_carrier
    UNION ALL SELECT 'tender', 'primary_key', tender_id::VARCHAR FROM silver_tender
    UNION ALL SELECT 'shipment', 'primary_key', shipment_id::VARCHAR FROM silver_shipment
    UNION ALL SELECT 'internal_shipment', 'primary_key', internal_shipment_id::VARCHAR FROM silver_internal_shipment
    UNION ALL SELECT 'brokered_shipment', 'primary_key', brokered_shipment_id::VARCHAR FROM silver_brokered_shipment
    UNION ALL SELECT 'dispatch', 'primary_key', shipment_id || ' ' || driver_id || ' ' || truck_id FROM silver_dispatch
    UNION ALL SELECT 'vehicle', 'registration_number', registration_number FROM latest_vehicle
), checks AS (
    SELECT table_name, 'primary_key' AS constraint_name FROM feed_names
    UNION ALL SELECT 'vehicle', 'registration_number'
)
SELECT table_name,
       constraint_name,
       coalesce(sum(uses), 0)::BIGINT AS checked_rows,
       coalesce(sum(uses) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (uses > 1) AS duplicate_keys,
       checked_rows - null_rows - distinct_keys AS surplus_rows
FROM checks
LEFT JOIN (SELECT *, count(*) AS uses FROM keys GROUP BY ALL) USING (table_name, constraint_name)
GROUP BY table_name, constraint_name
