WITH reports AS (
    SELECT shipment_id, delivery_date::DATE AS delivery_day, min(batch_date) AS reported_on
    FROM shipment_history
    WHERE delivery_status = 'Delivered' AND shipment_id IS NOT NULL AND delivery_date IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_day, count(*) AS shipments, count(*) FILTER (reported_on > delivery_day + 3) AS reported_late
FROM reports
GROUP BY delivery_day
