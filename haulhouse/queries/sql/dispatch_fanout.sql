SELECT shipment_id,
       count(*) AS dispatch_rows,
       count(DISTINCT (driver_id, truck_id)) AS pairs,
       first(driver_id ORDER BY driver_id, truck_id) AS driver_id,
       first(truck_id ORDER BY driver_id, truck_id) AS truck_id
FROM silver_dispatch
GROUP BY shipment_id
HAVING pairs > 1
