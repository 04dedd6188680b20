WITH crews AS (
    SELECT * FROM silver_dispatch
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY driver_id, truck_id) = 1
)
SELECT s.shipment_id,
       tender_id,
       d.driver_id,
       v.vehicle_id,
       client_id,
       c.carrier_id,
       pickup_address,
       delivery_address,
       strftime(delivery_date, '%Y%m%d')::INTEGER AS delivery_date_key,
       shipment_type,
       delivery_status,
       temp_requirements,
       distance_miles,
       weight_lbs,
       fuel_cost_usd,
       rate_usd,
       profit_margin_usd
FROM accepted_shipments AS s
LEFT JOIN crews ON crews.shipment_id = if(shipment_type = 'Internal', s.shipment_id, NULL)
LEFT JOIN latest_driver AS d ON d.driver_id = crews.driver_id
LEFT JOIN latest_vehicle AS v ON v.vehicle_id = crews.truck_id
LEFT JOIN latest_third_party_carrier AS c ON c.carrier_id = s.carrier_id
