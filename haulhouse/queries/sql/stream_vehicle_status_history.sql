WITH changes AS (
    SELECT vehicle_id, vehicle_status, batch_date AS effective_date
    FROM daily_vehicle
    WINDOW days AS (PARTITION BY vehicle_id ORDER BY batch_date)
    QUALIFY row_number() OVER days = 1 OR vehicle_status IS DISTINCT FROM lag(vehicle_status) OVER days
)
SELECT *,
       lead(effective_date) OVER (PARTITION BY vehicle_id ORDER BY effective_date) AS expiry_date,
       expiry_date IS NULL AS is_current
FROM changes
