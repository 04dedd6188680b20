SELECT table_name,
       coalesce(sum(bronze_count), 0)::BIGINT AS bronze_count,
       coalesce(sum(silver_count), 0)::BIGINT AS silver_count,
       if(sum(bronze_count) != sum(silver_count), 'FAIL', 'PASS') AS status
FROM feed_names
LEFT JOIN rows_by_day USING (table_name)
GROUP BY table_name
