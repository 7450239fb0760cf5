{decoded_events}
SELECT schema_name, table_name, source_ts::DATE AS day, count(*) AS events FROM decoded GROUP BY ALL
