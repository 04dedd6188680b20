SELECT * FROM daily_trailers QUALIFY batch_date = max(batch_date) OVER (PARTITION BY trailer_id)
