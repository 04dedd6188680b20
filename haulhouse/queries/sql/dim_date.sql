WITH days AS (SELECT range::DATE AS full_date FROM range(DATE '1995-01-01', DATE '2036-01-01', INTERVAL 1 DAY))
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
       full_date,
       day(full_date)::INTEGER AS day,
       month(full_date)::INTEGER AS month,
       monthname(full_date) AS month_name,
       quarter(full_date)::INTEGER AS quarter,
       year(full_date)::INTEGER AS year,
       dayname(full_date) AS weekday_name,
       isodow(full_date) > 5 AS is_weekend,
       count(delivery_date) AS shipment_rows
FROM days
LEFT JOIN silver_shipment ON delivery_date::DATE = full_date
GROUP BY full_date
