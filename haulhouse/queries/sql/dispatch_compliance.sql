WITH judged AS (
    SELECT d.*, s.delivery_status, s.delivery_date, s.temp_requirements, weight_lbs,
           license_expiry_date, hos_status, has_refrigeration, capacity_lbs
    FROM silver_dispatch AS d
    JOIN latest_shipment AS s USING (shipment_id)
    LEFT JOIN latest_tender USING (tender_id)
    LEFT JOIN latest_driver USING (driver_id)
    LEFT JOIN latest_trailers USING (trailer_id)
)
SELECT shipment_id, 'expired_license' AS violation, driver_id::VARCHAR AS subject_id
FROM judged WHERE license_expiry_date < delivery_date::DATE
UNION
SELECT shipment_id, 'hours_of_service', driver_id::VARCHAR
FROM judged WHERE hos_status = 'Non-Compliant' AND delivery_status IN ('Pending', 'In_Transit')
UNION
SELECT shipment_id, 'no_refrigeration', trailer_id
FROM judged WHERE temp_requirements IN ('Frozen', 'Deep Frozen', 'Controlled Cool') AND NOT has_refrigeration
UNION
SELECT shipment_id, 'overweight', trailer_id
FROM judged WHERE weight_lbs > capacity_lbs
