WITH orphans (child_table, child_column, parent_table, orphan_value) AS (
    SELECT 'trucks', 'vehicle_id', 'vehicle', c.vehicle_id::VARCHAR
    FROM silver_trucks AS c ANTI JOIN silver_vehicle AS p ON c.vehicle_id = p.vehicle_id
    UNION ALL
    SELECT 'trailers', 'vehicle_id', 'vehicle', c.vehicle_id::VARCHAR
    FROM silver_trailers AS c ANTI JOIN silver_vehicle AS p ON c.vehicle_id = p.vehicle_id
    UNION ALL
    SELECT 'service_event', 'vehicle_id', 'vehicle', c.vehicle_id::VARCHAR
    FROM silver_service_event AS c ANTI JOIN silver_vehicle AS p ON c.vehicle_id = p.vehicle_id
    UNION ALL
    SELECT 'tender', 'client_id', 'client', c.client_id::VARCHAR
    FROM silver_tender AS c ANTI JOIN silver_client AS p ON c.client_id = p.client_id
    UNION ALL
    SELECT 'shipment', 'tender_id', 'tender', c.tender_id::VARCHAR
    FROM silver_shipment AS c ANTI JOIN silver_tender AS p ON c.tender_id = p.tender_id
    UNION ALL
    SELECT 'internal_shipment', 'internal_shipment_id', 'shipment', c.internal_shipment_id::VARCHAR
    FROM silver_internal_shipment AS c ANTI JOIN silver_shipment AS p ON c.internal_shipment_id = p.shipment_id
    UNION ALL
    SELECT 'brokered_shipment', 'brokered_shipment_id', 'shipment', c.brokered_shipment_id::VARCHAR
    FROM silver_brokered_shipment AS c ANTI JOIN silver_shipment AS p ON c.brokered_shipment_id = p.shipment_id
    UNION ALL
    SELECT 'brokered_shipment', 'carrier_id', 'third_party_carrier', c.carrier_id::VARCHAR
    FROM silver_brokered_shipment AS c ANTI JOIN silver_third_party_carrier AS p ON c.carrier_id = p.carrier_id
    UNION ALL
    SELECT 'dispatch', 'shipment_id', 'internal_shipment', c.shipment_id::VARCHAR
    FROM silver_dispatch AS c ANTI JOIN silver_internal_shipment AS p ON c.shipment_id = p.internal_shipment_id
    UNION ALL
    SELECT 'dispatch', 'driver_id', 'driver', c.driver_id::VARCHAR
    FROM silver_dispatch AS c ANTI JOIN silver_driver AS p ON c.driver_id = p.driver_id
    UNION ALL
    SELECT 'dispatch', 'truck_id', 'trucks', c.truck_id::VARCHAR
    FROM silver_dispatch AS c ANTI JOIN silver_trucks AS p ON c.truck_id = p.truck_id
    UNION ALL
    SELECT 'dispatch', 'trailer_id', 'trailers', c.trailer_id::VARCHAR
    FROM silver_dispatch AS c ANTI JOIN silver_trailers AS p ON c.trailer_id = p.trailer_id
)
SELECT *, count(*) AS row_count FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
