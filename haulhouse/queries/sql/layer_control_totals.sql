WITH measures (measure, table_name, raw_column) AS (
    VALUES
        ('distance_miles', 'shipment', 'distance'),
        ('weight_lbs', 'tender', 'weight'),
        ('fuel_cost_usd', 'internal_shipment', 'fuel_costs'),
        ('rate_usd', 'brokered_shipment', 'rate'),
        ('profit_margin_usd', 'brokered_shipment', 'profit_margin')
), amounts AS (
    SELECT measure, 'bronze' AS layer, read_amount(cell) AS amount
    FROM measures JOIN raw_cells USING (table_name) WHERE column_name = raw_column
    UNION ALL
    SELECT measure, 'silver', read_amount(cell)
    FROM measures JOIN silver_cells USING (table_name) WHERE column_name = measure
    UNION ALL
    SELECT measure, 'gold', amount
    FROM accepted_shipments
    UNPIVOT (amount FOR measure IN (distance_miles, weight_lbs, fuel_cost_usd, rate_usd, profit_margin_usd))
)
SELECT measure,
       count(amount) FILTER (layer = 'bronze') AS bronze_values,
       coalesce(sum(amount) FILTER (layer = 'bronze'), 0)::DECIMAL(20, 2) AS bronze_total,
       count(amount) FILTER (layer = 'silver') AS silver_values,
       coalesce(sum(amount) FILTER (layer = 'silver'), 0)::DECIMAL(20, 2) AS silver_total,
       count(amount) FILTER (layer = 'gold') AS gold_values,
       coalesce(sum(amount) FILTER (layer = 'gold'), 0)::DECIMAL(20, 2) AS gold_total
FROM measures
LEFT JOIN amounts USING (measure)
GROUP BY measure
