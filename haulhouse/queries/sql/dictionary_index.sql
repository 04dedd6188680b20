SELECT feeds.ordinal,
       table_name,
       silver_count AS row_count,
       count(*)::INTEGER AS column_count,
       count(*)::INTEGER AS nullable_columns,
       0 AS non_nullable_columns,
       count(*) FILTER (has_nulls)::INTEGER AS columns_with_nulls
FROM feed_names AS feeds
JOIN silver_refresh USING (table_name)
JOIN data_dictionary USING (table_name)
GROUP BY feeds.ordinal, table_name, silver_count
