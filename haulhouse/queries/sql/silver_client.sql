SELECT * EXCLUDE (batch_date) FROM client_history
