SELECT year(delivery_date)::INTEGER AS year,
       quarter(delivery_date)::INTEGER AS quarter,
       p.state AS pickup_state,
       d.state AS delivery_state,
       count(*) AS shipments,
       count(DISTINCT client_id) AS clients,
       sum(distance_miles)::DECIMAL(20, 2) AS distance_miles,
       sum(weight_lbs)::DECIMAL(20, 2) AS weight_lbs,
       sum(fuel_cost_usd)::DECIMAL(20, 2) AS fuel_cost_usd,
       sum(rate_usd)::DECIMAL(20, 2) AS rate_usd,
       sum(profit_margin_usd)::DECIMAL(20, 2) AS profit_margin_usd
FROM accepted_shipments
JOIN dim_location AS p ON p.full_address = pickup_address
JOIN dim_location AS d ON d.full_address = delivery_address
GROUP BY ALL
