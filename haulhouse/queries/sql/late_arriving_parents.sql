WITH links (child_table, child_column, parent_table, parent_column) AS (
    VALUES
        ('trucks', 'vehicle_id', 'vehicle', 'vehicle_id'),
        ('trailers', 'vehicle_id', 'vehicle', 'vehicle_id'),
        ('service_event', 'vehicle_id', 'vehicle', 'vehicle_id'),
        ('tender', 'client_id', 'client', 'client_id'),
        ('shipment', 'tender_id', 'tender', 'tender_id'),
        ('internal_shipment', 'internal_shipment_id', 'shipment', 'shipment_id'),
        ('brokered_shipment', 'brokered_shipment_id', 'shipment', 'shipment_id'),
        ('brokered_shipment', 'carrier_id', 'third_party_carrier', 'carrier_id'),
        ('dispatch', 'shipment_id', 'internal_shipment', 'internal_shipment_id'),
        ('dispatch', 'driver_id', 'driver', 'driver_id'),
        ('dispatch', 'truck_id', 'trucks', 'truck_id'),
        ('dispatch', 'trailer_id', 'trailers', 'trailer_id')
), firsts AS (
    SELECT table_name, column_name, cell, min(batch_date) AS day FROM silver_cells WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT child_table,
       child_column,
       count(*) AS used_keys,
       count(*) FILTER (p.day > c.day) AS late_keys,
       count(*) - count(p.day) AS missing_keys,
       avg(p.day - c.day) FILTER (p.day > c.day) AS avg_wait_days,
       (max(p.day - c.day) FILTER (p.day > c.day))::INTEGER AS max_wait_days
FROM links
JOIN firsts AS c ON c.table_name = child_table AND c.column_name = child_column
LEFT JOIN firsts AS p ON p.table_name = parent_table AND p.column_name = parent_column AND p.cell = c.cell
GROUP BY child_table, child_column
