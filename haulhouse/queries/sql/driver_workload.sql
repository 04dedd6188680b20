WITH crews AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS crew_size
    FROM (SELECT DISTINCT shipment_id, driver_id FROM silver_dispatch)
)
SELECT driver_id,
       strftime(delivery_date, '%Y-%m') AS delivery_month,
       count(*) AS shipments,
       count(*) FILTER (crew_size > 1) AS team_shipments,
       sum(coalesce(distance_miles, 0) / crew_size) AS allocated_miles
FROM accepted_shipments
JOIN crews USING (shipment_id)
WHERE shipment_type = 'Internal'
GROUP BY ALL
