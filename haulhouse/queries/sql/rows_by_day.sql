WITH arrivals (table_name, load_date, layer) AS (
    SELECT 'vehicle', batch_date, 'bronze' FROM raw_vehicle
    UNION ALL SELECT 'vehicle', batch_date, 'silver' FROM vehicle_history
    UNION ALL SELECT 'trucks', batch_date, 'bronze' FROM raw_trucks
    UNION ALL SELECT 'trucks', batch_date, 'silver' FROM trucks_history
    UNION ALL SELECT 'trailers', batch_date, 'bronze' FROM raw_trailers
    UNION ALL SELECT 'trailers', batch_date, 'silver' FROM trailers_history
    UNION ALL SELECT 'service_event', batch_date, 'bronze' FROM raw_service_event
    UNION ALL SELECT 'service_event', batch_date, 'silver' FROM service_event_history
    UNION ALL SELECT 'driver', batch_date, 'bronze' FROM raw_driver
    UNION ALL SELECT 'driver', batch_date, 'silver' FROM driver_history
    UNION ALL SELECT 'client', batch_date, 'bronze' FROM raw_client
    UNION ALL SELECT 'client', batch_date, 'silver' FROM client_history
    UNION ALL SELECT 'third_party_carrier', batch_date, 'bronze' FROM raw_third_party_carrier
    UNION ALL SELECT 'third_party_carrier', batch_date, 'silver' FROM third_party_carrier_history
    UNION ALL SELECT 'tender', batch_date, 'bronze' FROM raw_tender
    UNION ALL SELECT 'tender', batch_date, 'silver' FROM tender_history
    UNION ALL SELECT 'shipment', batch_date, 'bronze' FROM raw_shipment
    UNION ALL SELECT 'shipment', batch_date, 'silver' FROM shipment_history
    UNION ALL SELECT 'internal_shipment', batch_date, 'bronze' FROM raw_internal_shipment
    UNION ALL SELECT 'internal_shipment', batch_date, 'silver' FROM internal_shipment_history
    UNION ALL SELECT 'brokered_shipment', batch_date, 'bronze' FROM raw_brokered_shipment
    UNION ALL SELECT 'brokered_shipment', batch_date, 'silver' FROM brokered_shipment_history
    UNION ALL SELECT 'dispatch', batch_date, 'bronze' FROM raw_dispatch
    UNION ALL SELECT 'dispatch', batch_date, 'silver' FROM dispatch_history
)
SELECT table_name,
       load_date,
       count(*) FILTER (layer = 'bronze') AS bronze_count,
       count(*) FILTER (layer = 'silver') AS silver_count
FROM arrivals
GROUP BY ALL
