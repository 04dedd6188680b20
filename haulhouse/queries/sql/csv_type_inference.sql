SELECT table_name AS dataset,
       batch_date AS load_date,
       column_name,
       CASE
           WHEN count(cell) = 0 THEN 'absent'
           WHEN suffix(column_name, '_id') AND column_name NOT IN ('vehicle_id', 'truck_id', 'trailer_id')
               THEN 'bigint'
           WHEN bool_and(regexp_full_match(unpadded(cell), '[+-]?\d{1,18}')) THEN 'bigint'
           WHEN bool_and(number_text(cell) != '') THEN 'double'
           WHEN count(read_time(cell)) = count(cell) THEN 'timestamp'
           WHEN bool_and(lower(unpadded(cell)) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS filled_cells
FROM raw_cells
GROUP BY table_name, batch_date, column_name
