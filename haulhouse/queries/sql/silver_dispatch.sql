SELECT * EXCLUDE (batch_date) FROM dispatch_history
