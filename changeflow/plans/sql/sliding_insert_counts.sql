{change_events}
, ins AS (
  SELECT event_ms FROM events
  WHERE topic = 'shopdb.inventory.customers' AND op = 'c' AND event_ms IS NOT NULL
), starts AS (
  SELECT event_ms // 10000 * 10000 - k * 10000 AS s FROM ins, range(0, 6) AS t(k)
)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       count(*) AS "count"
FROM starts GROUP BY s
