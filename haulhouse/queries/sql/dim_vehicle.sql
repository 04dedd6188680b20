WITH days AS (
    SELECT vehicle_id, batch_date FROM daily_vehicle
    UNION SELECT vehicle_id, batch_date FROM daily_trucks
    UNION SELECT vehicle_id, batch_date FROM daily_trailers
), states AS (
    SELECT days.vehicle_id,
           days.batch_date,
           vehicle_type,
           vehicle_status,
           registration_number,
           if(vehicle_type = 'Trailer', NULL, engine_type) AS engine_type,
           if(vehicle_type = 'Trailer', NULL, current_mileage_k) AS current_mileage_k,
           if(vehicle_type = 'Truck', NULL, trailer_type) AS trailer_type,
           if(vehicle_type = 'Truck', NULL, has_refrigeration) AS has_refrigeration,
           if(vehicle_type = 'Truck', NULL, capacity_lbs) AS capacity_lbs,
           last_service_date::DATE AS last_service_date,
           next_service_date::DATE AS next_service_date
    FROM days
    ASOF JOIN daily_vehicle AS v ON v.vehicle_id = days.vehicle_id AND days.batch_date >= v.batch_date
    ASOF LEFT JOIN daily_trucks AS k ON k.vehicle_id = days.vehicle_id AND days.batch_date >= k.batch_date
    ASOF LEFT JOIN daily_trailers AS r ON r.vehicle_id = days.vehicle_id AND days.batch_date >= r.batch_date
), marked AS (
    SELECT *, lag(tracked) OVER (PARTITION BY vehicle_id ORDER BY batch_date) IS DISTINCT FROM tracked AS opens
    FROM (
        SELECT *,
               struct_pack(
                   vehicle_type, vehicle_status, registration_number, engine_type,
                   trailer_type, has_refrigeration, capacity_lbs
               ) AS tracked
        FROM states
    )
), dated AS (
    SELECT *, max(if(opens, batch_date, NULL)) OVER (PARTITION BY vehicle_id ORDER BY batch_date) AS effective_date
    FROM marked
), closing AS (
    SELECT * EXCLUDE (batch_date, tracked, opens)
    FROM dated
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY vehicle_id, effective_date)
)
SELECT *,
       lead(effective_date) OVER (PARTITION BY vehicle_id ORDER BY effective_date) AS expiry_date,
       expiry_date IS NULL AS is_current
FROM closing
