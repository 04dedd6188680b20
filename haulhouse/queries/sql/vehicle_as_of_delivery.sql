WITH deliveries AS (
    SELECT shipment_id, vehicle_id, strptime(delivery_date_key::VARCHAR, '%Y%m%d')::DATE AS delivery_day
    FROM fact_shipments
)
SELECT deliveries.*,
       past.effective_date AS version_date,
       past.vehicle_status AS status_then,
       present.vehicle_status AS status_now
FROM deliveries
JOIN dim_vehicle AS present ON present.vehicle_id = deliveries.vehicle_id AND present.is_current
ASOF LEFT JOIN dim_vehicle AS past ON past.vehicle_id = deliveries.vehicle_id AND delivery_day >= past.effective_date
