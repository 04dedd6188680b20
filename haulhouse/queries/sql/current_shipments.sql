SELECT * EXCLUDE (batch_date) FROM latest_shipment
