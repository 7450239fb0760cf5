{change_events}
, d AS (SELECT schema_name, table_name, op, make_timestamp(source_ts_ms * 1000)::DATE AS day FROM distinct_events)
SELECT (grouping(schema_name) + grouping(table_name) + grouping(op) + grouping(day))::INTEGER AS level,
       schema_name, table_name, op, day, count(*) AS events
FROM d GROUP BY ROLLUP (day, schema_name, table_name, op)
