SELECT client_id,
       company_name,
       count(shipment_id) AS shipments,
       count(*) FILTER (shipment_type = 'Brokered') AS brokered_shipments,
       coalesce(sum(weight_lbs), 0)::DECIMAL(20, 2) AS weight_lbs,
       coalesce(sum(rate_usd), 0)::DECIMAL(20, 2) AS rate_usd,
       coalesce(sum(profit_margin_usd), 0)::DECIMAL(20, 2) AS profit_margin_usd,
       count(shipment_id) / nullif(sum(count(shipment_id)) OVER (), 0) AS shipment_share,
       rank() OVER (ORDER BY count(shipment_id) DESC) AS volume_rank
FROM dim_client
LEFT JOIN accepted_shipments USING (client_id)
GROUP BY client_id, company_name
