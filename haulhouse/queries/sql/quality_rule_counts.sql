WITH counts (table_name, column_name, rule, action, violations) AS (
    SELECT 'vehicle', 'vehicle_id', 'missing', 'drop', count(*)
    FROM raw_vehicle WHERE vehicle_id IS NULL
    UNION ALL
    SELECT 'trucks', 'truck_id', 'missing', 'drop', count(*)
    FROM raw_trucks WHERE truck_id IS NULL
    UNION ALL
    SELECT 'trailers', 'trailer_id', 'missing', 'drop', count(*)
    FROM raw_trailers WHERE trailer_id IS NULL
    UNION ALL
    SELECT 'service_event', 'service_event_id', 'missing', 'drop', count(*)
    FROM raw_service_event WHERE service_event_id IS NULL
    UNION ALL
    SELECT 'driver', 'driver_id', 'missing', 'drop', count(*)
    FROM raw_driver WHERE driver_id IS NULL
    UNION ALL
    SELECT 'client', 'client_id', 'missing', 'drop', count(*)
    FROM raw_client WHERE client_id IS NULL
    UNION ALL
    SELECT 'third_party_carrier', 'carrier_id', 'missing', 'drop', count(*)
    FROM raw_third_party_carrier WHERE carrier_id IS NULL
    UNION ALL
    SELECT 'tender', 'tender_id', 'missing', 'drop', count(*)
    FROM raw_tender WHERE tender_id IS NULL
    UNION ALL
    SELECT 'dispatch', 'shipment_id', 'missing', 'drop', count(*)
    FROM raw_dispatch WHERE shipment_id IS NULL
    UNION ALL
    SELECT 'dispatch', 'driver_id', 'missing', 'drop', count(*)
    FROM raw_dispatch WHERE shipment_id IS NOT NULL AND driver_id IS NULL
    UNION ALL
    SELECT 'dispatch', 'truck_id', 'missing', 'drop', count(*)
    FROM raw_dispatch WHERE shipment_id IS NOT NULL AND driver_id IS NOT NULL AND truck_id IS NULL
    UNION ALL
    SELECT 'trucks', 'current_mileage', 'negative', 'nullify', count(*)
    FROM raw_trucks WHERE truck_id IS NOT NULL AND read_number(current_mileage) < 0
    UNION ALL
    SELECT 'trailers', 'capacity', 'non_positive', 'nullify', count(*)
    FROM raw_trailers WHERE trailer_id IS NOT NULL AND read_number(capacity) <= 0
    UNION ALL
    SELECT 'service_event', 'mechanic_cost', 'negative', 'drop', count(*)
    FROM raw_service_event WHERE service_event_id IS NOT NULL AND read_number(mechanic_cost) < 0
    UNION ALL
    SELECT 'internal_shipment', 'fuel_costs', 'negative', 'drop', count(*)
    FROM raw_internal_shipment WHERE read_number(fuel_costs) < 0
    UNION ALL
    SELECT 'tender', 'weight', 'non_positive', 'drop', count(*)
    FROM raw_tender WHERE tender_id IS NOT NULL AND read_number(weight) <= 0
    UNION ALL
    SELECT 'tender', 'distance', 'non_positive', 'drop', count(*)
    FROM raw_tender WHERE tender_id IS NOT NULL AND read_number(distance) <= 0
    UNION ALL
    SELECT 'shipment', 'distance', 'non_positive', 'drop', count(*)
    FROM raw_shipment WHERE read_number(distance) <= 0
    UNION ALL
    SELECT 'brokered_shipment', 'rate', 'non_positive', 'drop', count(*)
    FROM raw_brokered_shipment WHERE read_number(rate) <= 0
    UNION ALL
    SELECT 'brokered_shipment', 'profit_margin', 'negative', 'flag', count(*)
    FROM raw_brokered_shipment WHERE read_number(profit_margin) < 0
    UNION ALL
    SELECT 'driver', 'license_expiry_date', 'before_2000', 'flag', count(*)
    FROM raw_driver WHERE driver_id IS NOT NULL AND read_day(license_expiry_date) < DATE '2000-01-01'
    UNION ALL
    SELECT 'shipment', 'shipment_id', 'duplicate', 'flag', count(*) FROM duplicate_shipment_keys
    UNION ALL
    SELECT 'dispatch', 'shipment_id', 'duplicate', 'flag', count(*) FROM duplicate_dispatch_keys
    UNION ALL
    SELECT 'shipment', 'temp_requirements', 'mismatch', 'flag', count(*) FROM temperature_consistency
)
SELECT * FROM counts
