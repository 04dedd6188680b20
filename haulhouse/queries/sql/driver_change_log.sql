WITH compared AS (
    SELECT driver_id,
           batch_date,
           row_number() OVER days = 1 AS is_first,
           concat_ws(
               ',',
               if(first_name IS DISTINCT FROM lag(first_name) OVER days, 'first_name', NULL),
               if(last_name IS DISTINCT FROM lag(last_name) OVER days, 'last_name', NULL),
               if(license_number IS DISTINCT FROM lag(license_number) OVER days, 'license_number', NULL),
               if(license_expiry_date IS DISTINCT FROM lag(license_expiry_date) OVER days, 'license_expiry_date', NULL),
               if(hos_status IS DISTINCT FROM lag(hos_status) OVER days, 'hos_status', NULL),
               if(availability IS DISTINCT FROM lag(availability) OVER days, 'availability', NULL),
               if(city IS DISTINCT FROM lag(city) OVER days, 'city', NULL),
               if(state IS DISTINCT FROM lag(state) OVER days, 'state', NULL)
           ) AS differing
    FROM daily_driver
    WINDOW days AS (PARTITION BY driver_id ORDER BY batch_date)
)
SELECT driver_id,
       batch_date,
       CASE WHEN is_first THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
       if(is_first, '', differing) AS changed_columns
FROM compared
