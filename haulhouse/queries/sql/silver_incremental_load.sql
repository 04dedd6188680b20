SELECT table_name,
       load_date,
       if(load_date < DATE '2026-02-01', 1, 2) AS run_number,
       bronze_count,
       silver_count,
       if(bronze_count = silver_count, 'PASS', 'FAIL') AS status
FROM rows_by_day
