SELECT * EXCLUDE (batch_date) FROM internal_shipment_history
