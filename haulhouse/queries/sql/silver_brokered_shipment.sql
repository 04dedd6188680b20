SELECT * EXCLUDE (batch_date) FROM brokered_shipment_history
