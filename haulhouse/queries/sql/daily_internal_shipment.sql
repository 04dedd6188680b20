SELECT *
FROM internal_shipment_history
WHERE internal_shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY internal_shipment_id, batch_date
    ORDER BY fuel_cost_usd
) = 1
