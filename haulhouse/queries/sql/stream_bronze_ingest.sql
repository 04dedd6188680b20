SELECT batch_date AS load_date,
       count(*) AS row_count,
       count(*) - count(shipment_id) AS null_id_rows,
       count(DISTINCT shipment_id) AS shipments
FROM raw_shipment
GROUP BY ALL
