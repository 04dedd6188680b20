WITH flagged (table_name, column_name, action, record_key, bad_value, batch_date) AS (
    SELECT 'trucks', 'current_mileage', 'nullify', upper(trim(truck_id, ' ')), current_mileage, batch_date
    FROM raw_trucks WHERE truck_id IS NOT NULL AND read_number(current_mileage) < 0
    UNION ALL
    SELECT 'trailers', 'capacity', 'nullify', upper(trim(trailer_id, ' ')), capacity, batch_date
    FROM raw_trailers WHERE trailer_id IS NOT NULL AND read_number(capacity) <= 0
    UNION ALL
    SELECT 'brokered_shipment', 'profit_margin', 'flag', brokered_shipment_id::VARCHAR, profit_margin, batch_date
    FROM raw_brokered_shipment WHERE read_number(profit_margin) < 0 AND coalesce(read_number(rate) > 0, true)
    UNION ALL
    SELECT 'driver', 'license_expiry_date', 'flag', driver_id::VARCHAR, license_expiry_date, batch_date
    FROM raw_driver WHERE driver_id IS NOT NULL AND read_day(license_expiry_date) < DATE '2000-01-01'
)
SELECT * FROM flagged
