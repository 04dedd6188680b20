WITH limits (table_name, column_name, max_allowed) AS (
    VALUES
        ('driver', 'first_name', 50),
        ('driver', 'last_name', 50),
        ('driver', 'license_number', 50),
        ('driver', 'hos_status', 50),
        ('driver', 'availability', 50),
        ('driver', 'city', 50),
        ('driver', 'state', 50),
        ('vehicle', 'vehicle_id', 20),
        ('vehicle', 'vehicle_type', 10),
        ('vehicle', 'vehicle_status', 50),
        ('vehicle', 'registration_number', 50),
        ('trucks', 'engine_type', 50),
        ('trailers', 'trailer_type', 50),
        ('service_event', 'service_type', 50),
        ('service_event', 'outcome', 50),
        ('service_event', 'event_description', 200),
        ('client', 'company_name', 100),
        ('client', 'point_of_contact', 100),
        ('client', 'billing_address', 100),
        ('third_party_carrier', 'carrier_name', 100),
        ('third_party_carrier', 'point_of_contact', 100),
        ('third_party_carrier', 'compliance_status', 50),
        ('shipment', 'pickup_point', 200),
        ('shipment', 'delivery_point', 200),
        ('shipment', 'delivery_status', 50),
        ('shipment', 'temp_requirements', 50)
)
SELECT table_name,
       column_name,
       max_allowed,
       max(length(cell))::INTEGER AS max_length,
       count(*) FILTER (length(cell) > max_allowed) AS too_long
FROM limits
LEFT JOIN silver_cells USING (table_name, column_name)
GROUP BY table_name, column_name, max_allowed
