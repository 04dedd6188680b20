SELECT table_name AS dataset, load_date, bronze_count AS row_count, filled_cells, char_count
FROM rows_by_day
JOIN (
    SELECT table_name,
           batch_date AS load_date,
           count(nullif(cell, '')) AS filled_cells,
           coalesce(sum(length(cell)), 0)::BIGINT AS char_count
    FROM raw_cells
    GROUP BY ALL
) USING (table_name, load_date)
