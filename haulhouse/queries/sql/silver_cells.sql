SELECT 'vehicle' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM vehicle_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'trucks' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM trucks_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'trailers' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM trailers_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'service_event' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM service_event_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'driver' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM driver_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'client' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM client_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'third_party_carrier' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM third_party_carrier_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'tender' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM tender_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'shipment' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM shipment_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'internal_shipment' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM internal_shipment_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'brokered_shipment' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM brokered_shipment_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
UNION ALL
SELECT 'dispatch' AS table_name, *
FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM dispatch_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
