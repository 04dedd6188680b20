SELECT upper(trim(truck_id, ' ')) AS truck_id,
       upper(trim(license_plate, ' ')) AS license_plate,
       CASE upper(engine_type)
           WHEN 'DIESEL' THEN 'Diesel'
           WHEN 'GASOLINE' THEN 'Gasoline'
           WHEN 'ELECTRIC' THEN 'Electric'
           ELSE engine_type
       END AS engine_type,
       if(read_number(current_mileage) >= 0, read_int(current_mileage), NULL) AS current_mileage_k,
       upper(trim(truck_id, ' ')) AS vehicle_id,
       batch_date
FROM raw_trucks
WHERE truck_id IS NOT NULL
