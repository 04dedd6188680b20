SELECT * FROM daily_tender QUALIFY batch_date = max(batch_date) OVER (PARTITION BY tender_id)
