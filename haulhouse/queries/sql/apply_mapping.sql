SELECT client_id,
       strftime(read_time(expected_delivery_date), '%Y-%m') AS due_month,
       CASE upper(temp_requirements)
           WHEN 'AMBIENT' THEN 'Ambient'
           WHEN 'FROZEN' THEN 'Frozen'
           WHEN 'DEEP FROZEN' THEN 'Deep Frozen'
           WHEN 'DEEP_FROZEN' THEN 'Deep Frozen'
           WHEN 'CONTROLLED COOL' THEN 'Controlled Cool'
           WHEN 'CONTROLLED_COOL' THEN 'Controlled Cool'
           ELSE temp_requirements
       END AS temp_requirements,
       count(*) AS tender_rows,
       coalesce(sum(read_amount(weight)), 0)::DECIMAL(20, 2) AS weight_lbs,
       coalesce(sum(read_amount(weight)::DECIMAL(20, 2) * read_amount(distance)), 0)::DECIMAL(31, 4) AS pound_miles
FROM raw_tender
GROUP BY ALL
