SELECT shipment_id, tender_id, if(shipment_id IS NULL, 'no_shipment_id', reason) AS reason, silver_rows
FROM (SELECT shipment_id, count(*) AS silver_rows FROM silver_shipment GROUP BY ALL)
LEFT JOIN assessed_shipments USING (shipment_id)
WHERE shipment_id IS NULL OR reason IS NOT NULL
