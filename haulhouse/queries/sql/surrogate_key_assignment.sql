SELECT shipment_id, row_number() OVER (ORDER BY run_number, shipment_id) AS shipment_key, run_number
FROM (
    SELECT shipment_id, min(if(batch_date < DATE '2026-02-01', 1, 2)) AS run_number FROM daily_shipment GROUP BY ALL
)
