SELECT * EXCLUDE (batch_date) FROM shipment_history
