SELECT shipment_id,
       trim(pickup_point, ' ') AS pickup_point,
       trim(delivery_point, ' ') AS delivery_point,
       CASE upper(delivery_status)
           WHEN 'DELIVERED' THEN 'Delivered'
           WHEN 'PENDING' THEN 'Pending'
           WHEN 'IN_TRANSIT' THEN 'In_Transit'
           WHEN 'IN TRANSIT' THEN 'In_Transit'
           ELSE delivery_status
       END AS delivery_status,
       read_time(delivery_date) AS delivery_date,
       CASE upper(temp_requirements)
           WHEN 'AMBIENT' THEN 'Ambient'
           WHEN 'FROZEN' THEN 'Frozen'
           WHEN 'DEEP FROZEN' THEN 'Deep Frozen'
           WHEN 'DEEP_FROZEN' THEN 'Deep Frozen'
           WHEN 'CONTROLLED COOL' THEN 'Controlled Cool'
           WHEN 'CONTROLLED_COOL' THEN 'Controlled Cool'
           ELSE temp_requirements
       END AS temp_requirements,
       assigned_driver_id,
       read_amount(distance) AS distance_miles,
       tender_id,
       batch_date
FROM raw_shipment
WHERE coalesce(read_number(distance) > 0, true)
