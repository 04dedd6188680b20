SELECT *
FROM driver_history
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id, batch_date
    ORDER BY first_name, last_name, license_number, license_expiry_date, hos_status, phone, email,
             address, city, state, zip_code, availability
) = 1
