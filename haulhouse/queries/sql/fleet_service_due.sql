SELECT vehicle_id,
       vehicle_type,
       vehicle_status,
       next_service_date,
       (next_service_date - DATE '2026-03-01')::INTEGER AS days_to_service,
       coalesce(days_to_service < 0, false) AS is_overdue,
       count(*) OVER history AS versions,
       (sum(if(
           vehicle_status = 'UnderMaintenance',
           greatest(least(expiry_date, DATE '2026-03-01') - effective_date, 0),
           0
       )) OVER history)::BIGINT AS maintenance_days
FROM dim_vehicle
WINDOW history AS (PARTITION BY vehicle_id)
QUALIFY is_current
