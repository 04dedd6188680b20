SELECT shipment_id,
       shipment_type,
       coalesce(f.driver_id, -1) AS driver_id,
       coalesce(f.vehicle_id, 'N/A') AS vehicle_id,
       coalesce(f.carrier_id, -1) AS carrier_id,
       if(f.driver_id IS NULL, 1, 0) + if(f.vehicle_id IS NULL, 1, 0) + if(f.carrier_id IS NULL, 1, 0) AS na_keys
FROM fact_shipments AS f
