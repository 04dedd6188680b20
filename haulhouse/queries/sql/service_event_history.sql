SELECT service_event_id,
       read_time(service_date) AS service_date,
       CASE upper(service_type)
           WHEN 'REPAIR' THEN 'Repair'
           WHEN 'MAINTENANCE' THEN 'Maintenance'
           WHEN 'MAINTAINENCE' THEN 'Maintenance'
           WHEN 'TIRES' THEN 'Tires'
           WHEN 'REPLACE_PART' THEN 'Replace_Part'
           ELSE service_type
       END AS service_type,
       trim(description, ' ') AS event_description,
       CASE upper(outcome)
           WHEN 'READY_FOR_DISPATCH' THEN 'Ready_for_Dispatch'
           WHEN 'UNDER_MAINTENANCE' THEN 'Under_Maintenance'
           WHEN 'UNDER_MAINTAINENCE' THEN 'Under_Maintenance'
           ELSE outcome
       END AS outcome,
       read_amount(mechanic_cost) AS mechanic_cost_usd,
       upper(trim(vehicle_id, ' ')) AS vehicle_id,
       batch_date
FROM raw_service_event
WHERE service_event_id IS NOT NULL AND coalesce(read_number(mechanic_cost) >= 0, true)
