SELECT * FROM daily_third_party_carrier QUALIFY batch_date = max(batch_date) OVER (PARTITION BY carrier_id)
