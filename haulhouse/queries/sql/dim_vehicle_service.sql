WITH events AS (
    SELECT * FROM daily_service_event QUALIFY batch_date = min(batch_date) OVER (PARTITION BY service_event_id)
), vehicles AS (
    SELECT vehicle_id,
           max(effective_date) FILTER (effective_date < DATE '2026-02-01') AS after_first_run,
           max(effective_date) AS after_second_run
    FROM dim_vehicle
    GROUP BY vehicle_id
)
SELECT service_event_id,
       vehicle_id,
       coalesce(if(batch_date < DATE '2026-02-01', after_first_run, NULL), after_second_run)
           AS vehicle_effective_date,
       service_date,
       service_type,
       event_description,
       outcome,
       mechanic_cost_usd
FROM events
JOIN vehicles USING (vehicle_id)
