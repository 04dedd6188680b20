SELECT *
FROM brokered_shipment_history
WHERE brokered_shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY brokered_shipment_id, batch_date
    ORDER BY brokered_status, profit_margin_usd, rate_usd, carrier_id
) = 1
