WITH days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM rows_by_day
)
SELECT feeds.table_name AS dataset,
       days.load_date,
       if(max(sent.load_date) = days.load_date, 'present', 'missing') AS status,
       max(sent.load_date) AS last_present_date
FROM feed_names AS feeds
JOIN days ON true
LEFT JOIN rows_by_day AS sent ON sent.table_name = feeds.table_name AND sent.load_date <= days.load_date
GROUP BY feeds.table_name, days.load_date
