SELECT client_id,
       avg(weight_lbs) AS avg_weight_lbs,
       avg(distance_miles) AS avg_distance_miles,
       count(*) FILTER (temp_requirements IN ('Frozen', 'Deep Frozen', 'Controlled Cool')) / count(*) AS cold_share
FROM accepted_shipments
WHERE weight_lbs IS NOT NULL AND distance_miles IS NOT NULL
GROUP BY client_id
