SELECT table_name,
       column_name,
       cell AS bad_value,
       if(regexp_matches(column_name, '_(lbs|usd|miles)$'), 'range', 'word_list') AS rule,
       count(*) AS row_count
FROM silver_cells
WHERE NOT CASE column_name
    WHEN 'vehicle_status' THEN cell IN ('Active', 'Dormant', 'Parked', 'UnderMaintenance')
    WHEN 'vehicle_type' THEN cell IN ('Truck', 'Trailer')
    WHEN 'engine_type' THEN cell IN ('Diesel', 'Gasoline', 'Electric')
    WHEN 'trailer_type' THEN cell IN ('Flatbed', 'Dryvan', 'Lowboy', 'Stepdeck')
    WHEN 'service_type' THEN cell IN ('Repair', 'Maintenance', 'Tires', 'Replace_Part')
    WHEN 'outcome' THEN cell IN ('Ready_for_Dispatch', 'Under_Maintenance')
    WHEN 'hos_status' THEN cell IN ('Compliant', 'Non-Compliant')
    WHEN 'compliance_status' THEN cell IN ('Compliant', 'Non-Compliant')
    WHEN 'availability' THEN cell IN ('Available', 'Unavailable')
    WHEN 'temp_requirements' THEN cell IN ('Ambient', 'Frozen', 'Deep Frozen', 'Controlled Cool')
    WHEN 'delivery_status' THEN cell IN ('Delivered', 'Pending', 'In_Transit')
    WHEN 'brokered_status' THEN cell IN ('Delivered', 'Pending')
    WHEN 'profit_margin_usd' THEN read_number(cell) >= 0
    ELSE column_name NOT IN ('capacity_lbs', 'weight_lbs', 'rate_usd', 'distance_miles') OR read_number(cell) > 0
END
GROUP BY ALL
