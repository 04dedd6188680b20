WITH conversions (table_name, column_name, target_type) AS (
    VALUES
        ('vehicle', 'last_service_date', 'timestamp'),
        ('vehicle', 'next_service_date', 'timestamp'),
        ('service_event', 'service_date', 'timestamp'),
        ('tender', 'expected_delivery_date', 'timestamp'),
        ('shipment', 'delivery_date', 'timestamp'),
        ('driver', 'license_expiry_date', 'date'),
        ('trailers', 'refrigeration', 'boolean'),
        ('trucks', 'current_mileage', 'int'),
        ('driver', 'zip', 'int'),
        ('trailers', 'capacity', 'decimal(10,2)'),
        ('service_event', 'mechanic_cost', 'decimal(10,2)'),
        ('tender', 'weight', 'decimal(10,2)'),
        ('tender', 'distance', 'decimal(10,2)'),
        ('shipment', 'distance', 'decimal(10,2)'),
        ('internal_shipment', 'fuel_costs', 'decimal(10,2)'),
        ('brokered_shipment', 'profit_margin', 'decimal(10,2)'),
        ('brokered_shipment', 'rate', 'decimal(10,2)')
), judged AS (
    SELECT *,
           CASE
               WHEN target_type IN ('timestamp', 'date') THEN read_time(cell) IS NOT NULL
               WHEN target_type = 'boolean'
                   AND lower(unpadded(cell)) IN ('true', 't', 'yes', 'y', 'false', 'f', 'no', 'n') THEN true
               ELSE number_text(cell) != ''
           END AS readable,
           CASE target_type
               WHEN 'int' THEN read_int(cell) IS NOT NULL
               WHEN 'decimal(10,2)' THEN read_amount(cell) IS NOT NULL
               ELSE true
           END AS fits
    FROM conversions
    LEFT JOIN raw_cells USING (table_name, column_name)
)
SELECT table_name,
       column_name,
       target_type,
       count(cell) AS filled_cells,
       count(cell) FILTER (NOT readable) AS unreadable,
       count(cell) FILTER (readable AND NOT fits) AS too_large,
       count(cell) FILTER (readable AND fits) AS converted
FROM judged
GROUP BY ALL
