WITH counts AS (
    SELECT table_name, column_name, count(*) - count(cell) AS nulls, count(DISTINCT cell) AS different
    FROM silver_cells
    GROUP BY ALL
)
SELECT table_name,
       column_name,
       ordinal,
       data_type,
       'Yes' AS nullable,
       coalesce(nulls, 0) AS null_count,
       null_count > 0 AS has_nulls,
       coalesce(different, 0) + has_nulls::INTEGER AS distinct_count
FROM silver_columns
LEFT JOIN counts USING (table_name, column_name)
