WITH delays AS (
    SELECT client_id, shipment_type, epoch(delivery_date - expected_delivery_date) / 3600 AS hours
    FROM accepted_shipments
    WHERE delivery_status = 'Delivered' AND expected_delivery_date IS NOT NULL
)
SELECT client_id,
       shipment_type,
       count(*) AS delivered,
       count(*) FILTER (hours > 0) AS late,
       1 - late / delivered AS on_time_rate,
       avg(hours) FILTER (hours > 0) AS avg_hours_late,
       max(hours) FILTER (hours > 0) AS max_hours_late
FROM delays
GROUP BY client_id, shipment_type
