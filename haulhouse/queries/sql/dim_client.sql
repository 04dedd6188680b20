SELECT client_id,
       company_name, point_of_contact, billing_address,
       effective_date,
       NULL::DATE AS expiry_date,
       true AS is_current
FROM latest_client
JOIN (SELECT client_id, min(batch_date) AS effective_date FROM client_history GROUP BY ALL)
    USING (client_id)
