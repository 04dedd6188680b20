WITH dated AS (
    SELECT *,
           year(delivery_date)::INTEGER AS year,
           quarter(delivery_date)::INTEGER AS quarter,
           month(delivery_date)::INTEGER AS month
    FROM accepted_shipments
)
SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
       END AS level,
       year,
       quarter,
       month,
       coalesce(dated.shipment_type, 'All') AS shipment_type,
       count(*) AS shipments,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered,
       sum(distance_miles)::DECIMAL(20, 2) AS distance_miles,
       sum(weight_lbs)::DECIMAL(20, 2) AS weight_lbs,
       sum(fuel_cost_usd)::DECIMAL(20, 2) AS fuel_cost_usd,
       sum(rate_usd)::DECIMAL(20, 2) AS rate_usd,
       sum(profit_margin_usd)::DECIMAL(20, 2) AS profit_margin_usd
FROM dated
GROUP BY ROLLUP (year, quarter, month), ROLLUP (dated.shipment_type)
HAVING count(*) > 0
