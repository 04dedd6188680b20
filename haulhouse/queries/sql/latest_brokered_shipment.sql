SELECT * FROM daily_brokered_shipment QUALIFY batch_date = max(batch_date) OVER (PARTITION BY brokered_shipment_id)
