WITH addresses AS (
    SELECT pickup_point AS full_address FROM silver_shipment UNION SELECT delivery_point FROM silver_shipment
), parsed AS (
    SELECT full_address,
           regexp_extract(full_address, ', ([^,]+), ([A-Z]{2}) (\d{5}(?:-\d{4})?)$', ['city', 'state', 'zip']) AS part
    FROM addresses
    WHERE full_address IS NOT NULL
)
SELECT full_address,
       nullif(part.city, '') AS city,
       nullif(part.state, '') AS state,
       nullif(part.zip, '') AS zip_code
FROM parsed
