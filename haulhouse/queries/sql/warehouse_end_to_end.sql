SELECT year(delivery_date)::INTEGER AS year,
       month(delivery_date)::INTEGER AS month,
       shipment_type,
       count(*) AS shipments,
       count(DISTINCT client_id) AS clients,
       sum(distance_miles)::DECIMAL(20, 2) AS distance_miles,
       sum(weight_lbs)::DECIMAL(20, 2) AS weight_lbs,
       sum(fuel_cost_usd)::DECIMAL(20, 2) AS fuel_cost_usd,
       sum(rate_usd)::DECIMAL(20, 2) AS rate_usd,
       sum(profit_margin_usd)::DECIMAL(20, 2) AS profit_margin_usd
FROM accepted_shipments
GROUP BY ALL
