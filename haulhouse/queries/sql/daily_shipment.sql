SELECT *
FROM shipment_history
WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id, batch_date
    ORDER BY pickup_point, delivery_point, delivery_status, delivery_date, temp_requirements,
             assigned_driver_id, distance_miles, tender_id
) = 1
