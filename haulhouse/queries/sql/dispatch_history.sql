SELECT shipment_id,
       driver_id,
       upper(trim(truck_id, ' ')) AS truck_id,
       upper(trim(trailer_id, ' ')) AS trailer_id,
       batch_date
FROM raw_dispatch
WHERE shipment_id IS NOT NULL AND driver_id IS NOT NULL AND truck_id IS NOT NULL
