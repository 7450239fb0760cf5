{change_events}
SELECT make_timestamp(event_ms // 10000 * 10000 * 1000) AS window_start,
       make_timestamp((event_ms // 10000 * 10000 + 10000) * 1000) AS window_end,
       count(*) AS "count"
FROM events
WHERE topic = 'shopdb.inventory.customers' AND op = 'c' AND event_ms IS NOT NULL
GROUP BY ALL
