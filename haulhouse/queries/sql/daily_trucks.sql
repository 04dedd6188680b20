SELECT *
FROM trucks_history
WHERE truck_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY truck_id, batch_date
    ORDER BY license_plate, engine_type, current_mileage_k, vehicle_id
) = 1
