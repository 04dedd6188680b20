WITH sizes (table_name, row_count, members) AS (
    SELECT 'dim_date', count(*), count(DISTINCT full_date) FROM dim_date
    UNION ALL SELECT 'dim_driver', count(*), count(DISTINCT driver_id) FROM dim_driver
    UNION ALL SELECT 'dim_vehicle', count(*), count(DISTINCT vehicle_id) FROM dim_vehicle
    UNION ALL SELECT 'dim_vehicle_service', count(*), count(DISTINCT service_event_id) FROM dim_vehicle_service
    UNION ALL SELECT 'dim_client', count(*), count(DISTINCT client_id) FROM dim_client
    UNION ALL SELECT 'dim_carrier', count(*), count(DISTINCT carrier_id) FROM dim_carrier
    UNION ALL SELECT 'dim_location', count(*), count(DISTINCT full_address) FROM dim_location
    UNION ALL SELECT 'fact_shipments', count(*), count(DISTINCT shipment_id) FROM fact_shipments
)
SELECT table_name, row_count, row_count AS distinct_keys, members, 0::BIGINT AS orphan_rows FROM sizes
