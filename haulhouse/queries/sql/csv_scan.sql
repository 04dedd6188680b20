SELECT * EXCLUDE (batch_date) FROM raw_dispatch
