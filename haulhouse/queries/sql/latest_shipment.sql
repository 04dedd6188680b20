SELECT * FROM daily_shipment QUALIFY batch_date = max(batch_date) OVER (PARTITION BY shipment_id)
