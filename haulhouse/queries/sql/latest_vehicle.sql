SELECT * FROM daily_vehicle QUALIFY batch_date = max(batch_date) OVER (PARTITION BY vehicle_id)
