WITH required (table_name, column_name) AS (
    VALUES
        ('vehicle', 'vehicle_id'),
        ('service_event', 'service_event_id'),
        ('driver', 'driver_id'),
        ('client', 'client_id'),
        ('third_party_carrier', 'carrier_id'),
        ('tender', 'tender_id'),
        ('shipment', 'shipment_id'),
        ('internal_shipment', 'internal_shipment_id'),
        ('brokered_shipment', 'brokered_shipment_id'),
        ('service_event', 'vehicle_id'),
        ('tender', 'client_id'),
        ('shipment', 'pickup_point'),
        ('shipment', 'delivery_point'),
        ('shipment', 'delivery_date'),
        ('shipment', 'tender_id')
)
SELECT table_name,
       column_name,
       count(batch_date) AS checked_rows,
       count(batch_date) - count(cell) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows,
       if(null_rows = 0, 'PASS', 'FAIL') AS status
FROM required
LEFT JOIN silver_cells USING (table_name, column_name)
GROUP BY table_name, column_name
