SELECT * EXCLUDE (batch_date) FROM vehicle_history
