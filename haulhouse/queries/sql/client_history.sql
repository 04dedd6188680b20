SELECT client_id,
       trim(company_name, ' ') AS company_name,
       trim(point_of_contact, ' ') AS point_of_contact,
       trim(phone, ' ') AS phone,
       lower(trim(email, ' ')) AS email,
       trim(billing_address, ' ') AS billing_address,
       batch_date
FROM raw_client
WHERE client_id IS NOT NULL
