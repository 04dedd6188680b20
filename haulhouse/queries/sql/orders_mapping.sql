SELECT o_orderkey AS order_key,
       strftime(o_orderdate, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(o_orderdate, '%Y-%m-%d') AS order_date,
       TRY_CAST(coalesce(o_totalprice, 0)::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
       if(o_orderstatus IN ('C', 'F'), 'Completed', o_orderstatus) AS order_status,
       o_custkey AS customer_id
FROM orders
