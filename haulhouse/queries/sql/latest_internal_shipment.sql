SELECT * FROM daily_internal_shipment QUALIFY batch_date = max(batch_date) OVER (PARTITION BY internal_shipment_id)
