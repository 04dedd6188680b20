SELECT shipment_id, driver_id, truck_id, count(*) AS row_count, count(DISTINCT trailer_id) AS trailer_count
FROM raw_dispatch
GROUP BY ALL
HAVING row_count > 1
