WITH renamed (table_name, column_name, source_column) AS (
    VALUES
        ('vehicle', 'vehicle_status', 'v_status'),
        ('vehicle', 'vehicle_type', 'v_type'),
        ('trucks', 'current_mileage_k', 'current_mileage'),
        ('trucks', 'vehicle_id', 'truck_id'),
        ('trailers', 'capacity_lbs', 'capacity'),
        ('trailers', 'has_refrigeration', 'refrigeration'),
        ('trailers', 'vehicle_id', 'trailer_id'),
        ('service_event', 'event_description', 'description'),
        ('service_event', 'mechanic_cost_usd', 'mechanic_cost'),
        ('driver', 'hos_status', 'hos'),
        ('driver', 'zip_code', 'zip'),
        ('tender', 'weight_lbs', 'weight'),
        ('tender', 'distance_miles', 'distance'),
        ('shipment', 'distance_miles', 'distance'),
        ('internal_shipment', 'fuel_cost_usd', 'fuel_costs'),
        ('brokered_shipment', 'brokered_status', 'b_status'),
        ('brokered_shipment', 'profit_margin_usd', 'profit_margin'),
        ('brokered_shipment', 'rate_usd', 'rate')
), targets AS (
    SELECT * REPLACE (coalesce(source_column, column_name) AS source_column)
    FROM data_dictionary
    LEFT JOIN renamed USING (table_name, column_name)
), sources AS (
    SELECT table_name, column_name AS source_column, count(*) - count(cell) AS nulls FROM raw_cells GROUP BY ALL
)
SELECT 'raw_' || table_name AS source_table,
       source_column,
       table_name AS target_table,
       column_name AS target_column,
       data_type,
       coalesce(nulls, 0) AS source_nulls,
       null_count AS target_nulls
FROM targets
LEFT JOIN sources USING (table_name, source_column)
