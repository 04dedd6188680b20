SELECT * EXCLUDE (batch_date) FROM service_event_history
