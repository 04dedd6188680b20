SELECT * EXCLUDE (batch_date) FROM trucks_history
