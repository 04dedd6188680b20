SELECT upper(trim(vehicle_id, ' ')) AS vehicle_id,
       trim(registration_number, ' ') AS registration_number,
       read_time(last_service_date) AS last_service_date,
       read_time(next_service_date) AS next_service_date,
       CASE upper(v_status)
           WHEN 'ACTIVE' THEN 'Active'
           WHEN 'DORMANT' THEN 'Dormant'
           WHEN 'PARKED' THEN 'Parked'
           WHEN 'UNDERMAINTENANCE' THEN 'UnderMaintenance'
           WHEN 'UNDERMAINTAINENCE' THEN 'UnderMaintenance'
           ELSE v_status
       END AS vehicle_status,
       CASE upper(v_type)
           WHEN 'TRUCK' THEN 'Truck'
           WHEN 'TRAILER' THEN 'Trailer'
           ELSE v_type
       END AS vehicle_type,
       batch_date
FROM raw_vehicle
WHERE vehicle_id IS NOT NULL
