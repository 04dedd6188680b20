SELECT s.shipment_id,
       tender_id,
       s.temp_requirements AS shipment_temp,
       t.temp_requirements AS tender_temp,
       t.temp_requirements != CASE upper(s.temp_requirements)
           WHEN 'AMBIENT' THEN 'Ambient'
           WHEN 'FROZEN' THEN 'Frozen'
           WHEN 'DEEP FROZEN' THEN 'Deep Frozen'
           WHEN 'DEEP_FROZEN' THEN 'Deep Frozen'
           WHEN 'CONTROLLED COOL' THEN 'Controlled Cool'
           WHEN 'CONTROLLED_COOL' THEN 'Controlled Cool'
           ELSE s.temp_requirements
       END AS real_conflict
FROM raw_shipment AS s
JOIN silver_tender AS t USING (tender_id)
WHERE coalesce(read_number(s.distance) > 0, true) AND s.temp_requirements != t.temp_requirements
