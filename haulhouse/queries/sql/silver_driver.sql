SELECT * EXCLUDE (batch_date) FROM driver_history
