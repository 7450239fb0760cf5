{change_events}
SELECT schema_name, table_name, make_timestamp(event_ms // 3600000 * 3600000 * 1000) AS hour,
       count(*) AS events,
       count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes, count(*) FILTER (WHERE op = 'r') AS snapshot_reads,
       count(DISTINCT key) AS distinct_keys
FROM distinct_events WHERE event_ms IS NOT NULL GROUP BY ALL
