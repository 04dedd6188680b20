SELECT tender_id,
       trim(product_description, ' ') AS product_description,
       trim(pickup_location, ' ') AS pickup_location,
       trim(dropoff_location, ' ') AS dropoff_location,
       read_time(expected_delivery_date) AS expected_delivery_date,
       CASE upper(temp_requirements)
           WHEN 'AMBIENT' THEN 'Ambient'
           WHEN 'FROZEN' THEN 'Frozen'
           WHEN 'DEEP FROZEN' THEN 'Deep Frozen'
           WHEN 'DEEP_FROZEN' THEN 'Deep Frozen'
           WHEN 'CONTROLLED COOL' THEN 'Controlled Cool'
           WHEN 'CONTROLLED_COOL' THEN 'Controlled Cool'
           ELSE temp_requirements
       END AS temp_requirements,
       read_amount(weight) AS weight_lbs,
       read_amount(distance) AS distance_miles,
       client_id,
       batch_date
FROM raw_tender
WHERE tender_id IS NOT NULL
  AND coalesce(read_number(weight) > 0, true)
  AND coalesce(read_number(distance) > 0, true)
