SELECT *
FROM third_party_carrier_history
WHERE carrier_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carrier_id, batch_date
    ORDER BY carrier_name, point_of_contact, phone, email, compliance_status
) = 1
