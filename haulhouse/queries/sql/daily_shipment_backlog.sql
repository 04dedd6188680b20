WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM raw_shipment
), known AS (
    SELECT *
    FROM days
    LEFT JOIN daily_shipment ON batch_date <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, shipment_id ORDER BY batch_date DESC) = 1
)
SELECT snapshot_date,
       count(*) FILTER (delivery_status = 'Pending') AS pending,
       count(*) FILTER (delivery_status = 'In_Transit') AS in_transit,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered,
       count(shipment_id) - pending - in_transit - delivered AS other,
       count(*) FILTER (delivery_status IN ('Pending', 'In_Transit') AND delivery_date < snapshot_date) AS overdue
FROM known
GROUP BY snapshot_date
