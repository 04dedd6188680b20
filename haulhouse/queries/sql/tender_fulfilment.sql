SELECT tender_id,
       client_id,
       count(shipment_id) AS shipments,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered,
       count(*) FILTER (pickup_point != pickup_location OR delivery_point != dropoff_location) AS rerouted,
       max(delivery_date) FILTER (delivery_status = 'Delivered') AS last_delivery,
       CASE
           WHEN shipments = 0 THEN 'unshipped'
           WHEN delivered = shipments THEN 'complete'
           WHEN delivered = 0 THEN 'open'
           ELSE 'partial'
       END AS fulfilment
FROM latest_tender
LEFT JOIN latest_shipment USING (tender_id)
GROUP BY tender_id, client_id
