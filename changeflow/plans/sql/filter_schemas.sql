{change_events}
SELECT topic, "partition", "offset", schema_name, table_name, op FROM events WHERE schema_name IN ('inventory')
