SELECT * FROM daily_client QUALIFY batch_date = max(batch_date) OVER (PARTITION BY client_id)
