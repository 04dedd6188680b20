SELECT *
FROM client_history
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id, batch_date
    ORDER BY company_name, point_of_contact, phone, email, billing_address
) = 1
