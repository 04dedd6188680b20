SELECT shipment_id,
       s.batch_date AS shipment_batch,
       d.batch_date AS dispatch_batch,
       assigned_driver_id,
       driver_id,
       truck_id,
       assigned_driver_id = driver_id AS driver_matches
FROM shipment_history AS s
JOIN dispatch_history AS d USING (shipment_id)
WHERE abs(s.batch_date - d.batch_date) <= 7
