WITH dropped (table_name, record_key, batch_date, column_name, rule, bad_value) AS (
    SELECT 'vehicle', vehicle_id::VARCHAR, batch_date, 'vehicle_id', 'missing', NULL
    FROM raw_vehicle WHERE vehicle_id IS NULL
    UNION ALL
    SELECT 'trucks', truck_id::VARCHAR, batch_date, 'truck_id', 'missing', NULL
    FROM raw_trucks WHERE truck_id IS NULL
    UNION ALL
    SELECT 'trailers', trailer_id::VARCHAR, batch_date, 'trailer_id', 'missing', NULL
    FROM raw_trailers WHERE trailer_id IS NULL
    UNION ALL
    SELECT 'service_event', service_event_id::VARCHAR, batch_date, 'service_event_id', 'missing', NULL
    FROM raw_service_event WHERE service_event_id IS NULL
    UNION ALL
    SELECT 'driver', driver_id::VARCHAR, batch_date, 'driver_id', 'missing', NULL
    FROM raw_driver WHERE driver_id IS NULL
    UNION ALL
    SELECT 'client', client_id::VARCHAR, batch_date, 'client_id', 'missing', NULL
    FROM raw_client WHERE client_id IS NULL
    UNION ALL
    SELECT 'third_party_carrier', carrier_id::VARCHAR, batch_date, 'carrier_id', 'missing', NULL
    FROM raw_third_party_carrier WHERE carrier_id IS NULL
    UNION ALL
    SELECT 'tender', tender_id::VARCHAR, batch_date, 'tender_id', 'missing', NULL
    FROM raw_tender WHERE tender_id IS NULL
    UNION ALL
    SELECT 'dispatch', shipment_id::VARCHAR, batch_date, 'shipment_id', 'missing', NULL
    FROM raw_dispatch WHERE shipment_id IS NULL
    UNION ALL
    SELECT 'dispatch', shipment_id::VARCHAR, batch_date, 'driver_id', 'missing', NULL
    FROM raw_dispatch WHERE shipment_id IS NOT NULL AND driver_id IS NULL
    UNION ALL
    SELECT 'dispatch', shipment_id::VARCHAR, batch_date, 'truck_id', 'missing', NULL
    FROM raw_dispatch WHERE shipment_id IS NOT NULL AND driver_id IS NOT NULL AND truck_id IS NULL
    UNION ALL
    SELECT 'service_event', service_event_id::VARCHAR, batch_date, 'mechanic_cost', 'negative', mechanic_cost::VARCHAR
    FROM raw_service_event WHERE service_event_id IS NOT NULL AND read_number(mechanic_cost) < 0
    UNION ALL
    SELECT 'internal_shipment', internal_shipment_id::VARCHAR, batch_date, 'fuel_costs', 'negative', fuel_costs::VARCHAR
    FROM raw_internal_shipment WHERE read_number(fuel_costs) < 0
    UNION ALL
    SELECT 'tender', tender_id::VARCHAR, batch_date, 'weight', 'non_positive', weight::VARCHAR
    FROM raw_tender WHERE tender_id IS NOT NULL AND read_number(weight) <= 0
    UNION ALL
    SELECT 'tender', tender_id::VARCHAR, batch_date, 'distance', 'non_positive', distance::VARCHAR
    FROM raw_tender WHERE tender_id IS NOT NULL AND read_number(distance) <= 0
      AND coalesce(read_number(weight) > 0, true)
    UNION ALL
    SELECT 'shipment', shipment_id::VARCHAR, batch_date, 'distance', 'non_positive', distance::VARCHAR
    FROM raw_shipment WHERE read_number(distance) <= 0
    UNION ALL
    SELECT 'brokered_shipment', brokered_shipment_id::VARCHAR, batch_date, 'rate', 'non_positive', rate::VARCHAR
    FROM raw_brokered_shipment WHERE read_number(rate) <= 0
)
SELECT * FROM dropped
