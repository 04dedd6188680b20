SELECT * EXCLUDE (batch_date) FROM third_party_carrier_history
