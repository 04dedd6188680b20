SELECT carrier_id,
       carrier_name, point_of_contact, compliance_status,
       effective_date,
       NULL::DATE AS expiry_date,
       true AS is_current
FROM latest_third_party_carrier
JOIN (SELECT carrier_id, min(batch_date) AS effective_date FROM third_party_carrier_history GROUP BY ALL)
    USING (carrier_id)
