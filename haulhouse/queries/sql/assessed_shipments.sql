SELECT s.shipment_id,
       s.tender_id,
       t.client_id,
       b.carrier_id,
       s.pickup_point AS pickup_address,
       s.delivery_point AS delivery_address,
       s.delivery_date,
       t.expected_delivery_date,
       if(internal_shipment_id IS NULL, 'Brokered', 'Internal') AS shipment_type,
       s.delivery_status,
       s.temp_requirements,
       s.distance_miles,
       t.weight_lbs,
       i.fuel_cost_usd,
       b.rate_usd,
       b.profit_margin_usd,
       CASE
           WHEN t.tender_id IS NULL THEN 'no_tender'
           WHEN c.client_id IS NULL THEN 'no_client'
           WHEN s.delivery_date IS NULL OR year(s.delivery_date) NOT BETWEEN 1995 AND 2035 THEN 'no_date'
           WHEN s.pickup_point IS NULL OR s.delivery_point IS NULL THEN 'no_location'
           WHEN internal_shipment_id IS NULL AND brokered_shipment_id IS NULL THEN 'no_subtype'
           WHEN internal_shipment_id = brokered_shipment_id THEN 'both_subtypes'
       END AS reason
FROM latest_shipment AS s
LEFT JOIN latest_tender AS t ON t.tender_id = s.tender_id
LEFT JOIN latest_client AS c ON c.client_id = t.client_id
LEFT JOIN latest_internal_shipment AS i ON internal_shipment_id = s.shipment_id
LEFT JOIN latest_brokered_shipment AS b ON brokered_shipment_id = s.shipment_id
