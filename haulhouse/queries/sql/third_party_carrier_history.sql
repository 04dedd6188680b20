SELECT carrier_id,
       trim(carrier_name, ' ') AS carrier_name,
       trim(point_of_contact, ' ') AS point_of_contact,
       trim(phone, ' ') AS phone,
       lower(trim(email, ' ')) AS email,
       CASE upper(compliance_status)
           WHEN 'COMPLIANT' THEN 'Compliant'
           WHEN 'NON-COMPLIANT' THEN 'Non-Compliant'
           ELSE compliance_status
       END AS compliance_status,
       batch_date
FROM raw_third_party_carrier
WHERE carrier_id IS NOT NULL
