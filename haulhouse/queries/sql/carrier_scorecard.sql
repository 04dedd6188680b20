SELECT carrier_id,
       carrier_name,
       compliance_status,
       count(shipment_id) AS shipments,
       count(*) FILTER (profit_margin_usd < 0) AS loss_shipments,
       coalesce(sum(rate_usd), 0)::DECIMAL(20, 2) AS rate_usd,
       coalesce(sum(profit_margin_usd), 0)::DECIMAL(20, 2) AS profit_margin_usd,
       sum(profit_margin_usd) FILTER (rate_usd IS NOT NULL)
           / nullif(sum(rate_usd) FILTER (profit_margin_usd IS NOT NULL), 0) AS margin_ratio,
       sum(rate_usd) FILTER (distance_miles IS NOT NULL)
           / nullif(sum(distance_miles) FILTER (rate_usd IS NOT NULL), 0) AS rate_per_mile
FROM dim_carrier
LEFT JOIN accepted_shipments USING (carrier_id)
GROUP BY carrier_id, carrier_name, compliance_status
