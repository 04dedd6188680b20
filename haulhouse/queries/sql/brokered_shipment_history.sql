SELECT brokered_shipment_id,
       CASE upper(b_status)
           WHEN 'DELIVERED' THEN 'Delivered'
           WHEN 'PENDING' THEN 'Pending'
           ELSE b_status
       END AS brokered_status,
       read_amount(profit_margin) AS profit_margin_usd,
       read_amount(rate) AS rate_usd,
       carrier_id,
       batch_date
FROM raw_brokered_shipment
WHERE coalesce(read_number(rate) > 0, true)
