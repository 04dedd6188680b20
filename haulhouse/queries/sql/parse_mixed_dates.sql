WITH read AS (
    SELECT shipment_id,
           delivery_date AS raw_text,
           read_time(delivery_date) AS iso,
           if(
               regexp_full_match(unpadded(delivery_date), '\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?'),
               try_strptime(unpadded(delivery_date), ['%m/%d/%Y', '%m/%d/%Y %H:%M']),
               NULL
           ) AS us
    FROM raw_shipment
)
SELECT shipment_id,
       raw_text,
       CASE
           WHEN raw_text IS NULL THEN 'missing'
           WHEN iso IS NOT NULL THEN 'iso'
           WHEN us IS NOT NULL THEN 'us'
           ELSE 'unreadable'
       END AS notation,
       coalesce(iso, us) AS delivery_time,
       strftime(delivery_time, '%Y-%m-%d') AS iso_date,
       strftime(delivery_time, '%Y%m%d')::INTEGER AS date_key
FROM read
