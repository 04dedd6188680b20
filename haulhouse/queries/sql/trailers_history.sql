SELECT upper(trim(trailer_id, ' ')) AS trailer_id,
       if(read_number(capacity) > 0, read_amount(capacity), NULL) AS capacity_lbs,
       CASE upper(trailer_type)
           WHEN 'FLATBED' THEN 'Flatbed'
           WHEN 'DRYVAN' THEN 'Dryvan'
           WHEN 'LOWBOY' THEN 'Lowboy'
           WHEN 'STEPDECK' THEN 'Stepdeck'
           ELSE trailer_type
       END AS trailer_type,
       CASE
           WHEN lower(unpadded(refrigeration)) IN ('true', 't', 'yes', 'y') THEN true
           WHEN lower(unpadded(refrigeration)) IN ('false', 'f', 'no', 'n') THEN false
           ELSE read_number(refrigeration) != 0
       END AS has_refrigeration,
       upper(trim(trailer_id, ' ')) AS vehicle_id,
       batch_date
FROM raw_trailers
WHERE trailer_id IS NOT NULL
