SELECT *
FROM service_event_history
WHERE service_event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_event_id, batch_date
    ORDER BY service_date, service_type, event_description, outcome, mechanic_cost_usd, vehicle_id
) = 1
