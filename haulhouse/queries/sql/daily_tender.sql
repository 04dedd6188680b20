SELECT *
FROM tender_history
WHERE tender_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tender_id, batch_date
    ORDER BY product_description, pickup_location, dropoff_location, expected_delivery_date,
             temp_requirements, weight_lbs, distance_miles, client_id
) = 1
