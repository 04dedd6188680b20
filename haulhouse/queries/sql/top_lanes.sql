SELECT p.city AS pickup_city,
       p.state AS pickup_state,
       row_number() OVER (PARTITION BY p.city, p.state ORDER BY count(*) DESC, d.state, d.city)::INTEGER
           AS lane_rank,
       d.city AS delivery_city,
       d.state AS delivery_state,
       count(*) AS shipments,
       avg(distance_miles) AS avg_distance_miles
FROM accepted_shipments
JOIN dim_location AS p ON p.full_address = pickup_address
JOIN dim_location AS d ON d.full_address = delivery_address
WHERE p.city IS NOT NULL AND d.city IS NOT NULL
GROUP BY p.city, p.state, d.city, d.state
QUALIFY lane_rank <= 5
