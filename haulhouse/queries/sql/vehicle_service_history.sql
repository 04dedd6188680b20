SELECT vehicle_id,
       service_event_id,
       (row_number() OVER visits)::INTEGER AS visit_number,
       service_date,
       service_type,
       mechanic_cost_usd,
       (service_date::DATE - lag(service_date::DATE) OVER visits)::INTEGER AS days_since_previous,
       (sum(coalesce(mechanic_cost_usd, 0)) OVER visits)::DECIMAL(20, 2) AS running_cost_usd
FROM dim_vehicle_service
WINDOW visits AS (PARTITION BY vehicle_id ORDER BY service_date, service_event_id)
