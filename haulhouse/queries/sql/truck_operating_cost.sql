WITH hauled AS (
    SELECT vehicle_id, count(*) AS loads, sum(distance_miles) AS miles, sum(fuel_cost_usd) AS fuel
    FROM fact_shipments
    GROUP BY ALL
), serviced AS (
    SELECT vehicle_id, count(*) AS visits, sum(mechanic_cost_usd) AS bills FROM dim_vehicle_service GROUP BY ALL
)
SELECT vehicle_id,
       engine_type,
       coalesce(loads, 0) AS shipments,
       coalesce(miles, 0)::DECIMAL(20, 2) AS distance_miles,
       coalesce(fuel, 0)::DECIMAL(20, 2) AS fuel_cost_usd,
       coalesce(visits, 0) AS service_events,
       coalesce(bills, 0)::DECIMAL(20, 2) AS mechanic_cost_usd,
       (fuel_cost_usd + mechanic_cost_usd) / nullif(distance_miles, 0) AS cost_per_mile
FROM dim_vehicle
LEFT JOIN hauled USING (vehicle_id)
LEFT JOIN serviced USING (vehicle_id)
WHERE is_current AND vehicle_type = 'Truck'
