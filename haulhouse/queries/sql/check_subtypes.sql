WITH members (entity, entity_id, claimed, in_first, in_second) AS (
    SELECT 'vehicle', vehicle_id, vehicle_type,
           EXISTS (FROM silver_trucks WHERE truck_id = v.vehicle_id),
           EXISTS (FROM silver_trailers WHERE trailer_id = v.vehicle_id)
    FROM latest_vehicle AS v
    UNION ALL
    SELECT 'shipment', shipment_id::VARCHAR, NULL,
           EXISTS (FROM silver_internal_shipment WHERE internal_shipment_id = shipment_id),
           EXISTS (FROM silver_brokered_shipment WHERE brokered_shipment_id = shipment_id)
    FROM latest_shipment
)
SELECT entity,
       entity_id,
       CASE
           WHEN in_first AND in_second THEN 'both_subtypes'
           WHEN NOT in_first AND NOT in_second THEN 'no_subtype'
           WHEN (claimed = 'Truck' AND in_second) OR (claimed = 'Trailer' AND in_first) THEN 'wrong_subtype'
       END AS problem
FROM members
WHERE problem IS NOT NULL
