SELECT shipment_id, sum(sent)::BIGINT AS row_count, count(*) AS batch_count, max(sent) AS max_rows_per_batch
FROM (SELECT shipment_id, batch_date, count(*) AS sent FROM raw_shipment GROUP BY ALL)
GROUP BY shipment_id
HAVING row_count > 1
