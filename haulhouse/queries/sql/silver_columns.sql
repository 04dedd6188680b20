WITH described AS (
    SELECT 'vehicle' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_vehicle)
    UNION ALL
    SELECT 'trucks' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_trucks)
    UNION ALL
    SELECT 'trailers' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_trailers)
    UNION ALL
    SELECT 'service_event' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_service_event)
    UNION ALL
    SELECT 'driver' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_driver)
    UNION ALL
    SELECT 'client' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_client)
    UNION ALL
    SELECT 'third_party_carrier' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_third_party_carrier)
    UNION ALL
    SELECT 'tender' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_tender)
    UNION ALL
    SELECT 'shipment' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_shipment)
    UNION ALL
    SELECT 'internal_shipment' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_internal_shipment)
    UNION ALL
    SELECT 'brokered_shipment' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_brokered_shipment)
    UNION ALL
    SELECT 'dispatch' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE SELECT * FROM silver_dispatch)
)
SELECT table_name,
       column_name,
       ordinal::INTEGER AS ordinal,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM described
