SELECT driver_id,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       upper(trim(license_number, ' ')) AS license_number,
       read_day(license_expiry_date) AS license_expiry_date,
       CASE upper(hos)
           WHEN 'COMPLIANT' THEN 'Compliant'
           WHEN 'NON-COMPLIANT' THEN 'Non-Compliant'
           ELSE hos
       END AS hos_status,
       trim(phone, ' ') AS phone,
       lower(trim(email, ' ')) AS email,
       trim(address, ' ') AS address,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(trim(city, ' '), ' ')], ' ') AS city,
       trim(state, ' ') AS state,
       read_int(zip) AS zip_code,
       CASE upper(availability)
           WHEN 'AVAILABLE' THEN 'Available'
           WHEN 'UNAVAILABLE' THEN 'Unavailable'
           ELSE availability
       END AS availability,
       batch_date
FROM raw_driver
WHERE driver_id IS NOT NULL
