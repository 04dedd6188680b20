WITH compared AS (
    SELECT *,
           lag(load_date) OVER deliveries AS previous_date,
           nullif(lag(inferred_type) OVER deliveries, 'absent') AS old_type,
           nullif(inferred_type, 'absent') AS new_type
    FROM csv_type_inference
    WINDOW deliveries AS (PARTITION BY dataset, column_name ORDER BY load_date)
)
SELECT dataset,
       load_date,
       column_name,
       previous_date,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type,
       new_type
FROM compared
WHERE previous_date IS NOT NULL AND old_type IS DISTINCT FROM new_type
