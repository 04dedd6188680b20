SELECT DISTINCT
       d.*,
       CASE
           WHEN k.vehicle_id IS NULL THEN 'unknown'
           WHEN k.vehicle_type = 'Truck' THEN 'ok'
           ELSE 'wrong_type'
       END AS truck_check,
       CASE
           WHEN trailer_id IS NULL THEN 'none'
           WHEN r.vehicle_id IS NULL THEN 'unknown'
           WHEN r.vehicle_type = 'Trailer' THEN 'ok'
           ELSE 'wrong_type'
       END AS trailer_check,
       coalesce(k.vehicle_type = 'Trailer' AND r.vehicle_type = 'Truck', false) AS swapped
FROM silver_dispatch AS d
LEFT JOIN latest_vehicle AS k ON k.vehicle_id = truck_id
LEFT JOIN latest_vehicle AS r ON r.vehicle_id = trailer_id
