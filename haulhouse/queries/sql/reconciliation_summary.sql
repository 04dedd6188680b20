SELECT count(*) AS tables, count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed
FROM silver_refresh
