SELECT *
FROM (VALUES
    (1, 'vehicle'),
    (2, 'trucks'),
    (3, 'trailers'),
    (4, 'service_event'),
    (5, 'driver'),
    (6, 'client'),
    (7, 'third_party_carrier'),
    (8, 'tender'),
    (9, 'shipment'),
    (10, 'internal_shipment'),
    (11, 'brokered_shipment'),
    (12, 'dispatch')
) AS feeds (ordinal, table_name)
