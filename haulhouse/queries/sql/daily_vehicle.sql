SELECT *
FROM vehicle_history
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, batch_date
    ORDER BY registration_number, last_service_date, next_service_date, vehicle_status, vehicle_type
) = 1
