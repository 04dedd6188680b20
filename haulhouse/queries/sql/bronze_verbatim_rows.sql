SELECT COLUMNS(* EXCLUDE (batch_date))::VARCHAR, batch_date AS load_date FROM raw_service_event
