SELECT shipment_id,
       delivery_status,
       delivery_date,
       first_seen,
       batch_date AS last_seen,
       first_delivered,
       first_delivered IS NOT NULL AND delivery_status IS DISTINCT FROM 'Delivered' AS reopened
FROM latest_shipment
JOIN (
    SELECT shipment_id,
           min(batch_date) AS first_seen,
           min(batch_date) FILTER (delivery_status = 'Delivered') AS first_delivered
    FROM shipment_history
    GROUP BY shipment_id
) USING (shipment_id)
