SELECT * FROM daily_driver QUALIFY batch_date = max(batch_date) OVER (PARTITION BY driver_id)
