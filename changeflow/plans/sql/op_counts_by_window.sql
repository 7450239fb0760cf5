{change_events}
SELECT schema_name, table_name, op,
       make_timestamp(event_ms // 10000 * 10000 * 1000) AS window_start,
       make_timestamp((event_ms // 10000 * 10000 + 10000) * 1000) AS window_end,
       count(*) AS "count"
FROM distinct_events WHERE event_ms IS NOT NULL GROUP BY ALL
