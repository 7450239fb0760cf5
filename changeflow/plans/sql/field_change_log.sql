{field_changes}
SELECT s AS schema_name, t AS table_name, k AS key, lsn, column_name, old_value, new_value,
       make_timestamp(sts * 1000) AS source_ts
FROM changes WHERE old_value IS DISTINCT FROM new_value
