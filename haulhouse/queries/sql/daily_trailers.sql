SELECT *
FROM trailers_history
WHERE trailer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trailer_id, batch_date
    ORDER BY capacity_lbs, trailer_type, has_refrigeration, vehicle_id
) = 1
