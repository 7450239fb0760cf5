{change_events}
SELECT schema_name, table_name, make_timestamp(source_ts_ms // 3600000 * 3600000 * 1000) AS hour,
       count(*) AS events, min(event_ms - source_ts_ms) AS min_lag_ms, max(event_ms - source_ts_ms) AS max_lag_ms,
       avg(event_ms - source_ts_ms) AS avg_lag_ms
FROM distinct_events WHERE event_ms IS NOT NULL AND source_ts_ms IS NOT NULL GROUP BY ALL
