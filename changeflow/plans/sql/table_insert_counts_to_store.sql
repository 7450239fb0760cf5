{change_events}
, ins AS (SELECT concat_ws('.', schema_name, table_name) AS "table", event_ms FROM events WHERE op = 'c' AND event_ms IS NOT NULL)
SELECT "table", make_timestamp(event_ms // 10000 * 10000 * 1000) AS window_start,
       make_timestamp((event_ms // 10000 * 10000 + 10000) * 1000) AS window_end, count(*) AS "count"
FROM ins
WHERE event_ms // 10000 * 10000 + 10000 <= (SELECT max(event_ms) - 10000 FROM ins)
GROUP BY ALL
