SELECT driver_id,
       first_name, last_name, license_number, license_expiry_date, hos_status, availability, city, state,
       effective_date,
       NULL::DATE AS expiry_date,
       true AS is_current
FROM latest_driver
JOIN (SELECT driver_id, min(batch_date) AS effective_date FROM driver_history GROUP BY ALL)
    USING (driver_id)
