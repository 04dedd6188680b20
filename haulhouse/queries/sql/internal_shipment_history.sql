SELECT internal_shipment_id,
       read_amount(fuel_costs) AS fuel_cost_usd,
       batch_date
FROM raw_internal_shipment
WHERE coalesce(read_number(fuel_costs) >= 0, true)
