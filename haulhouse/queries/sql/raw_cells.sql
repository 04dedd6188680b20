SELECT 'vehicle' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_vehicle)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'trucks' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_trucks)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'trailers' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_trailers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'service_event' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_service_event)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'driver' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_driver)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'client' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_client)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'third_party_carrier' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_third_party_carrier)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'tender' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_tender)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'shipment' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_shipment)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'internal_shipment' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_internal_shipment)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'brokered_shipment' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_brokered_shipment)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'dispatch' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM raw_dispatch)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
