{change_events}
, cust_ev AS (
  SELECT DISTINCT key, value, event_ms,
         CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN TRY_CAST(json_extract_string(p, '$.after.id') AS BIGINT)
              ELSE TRY_CAST(json_extract_string(p, '$.before.id') AS BIGINT) END AS id
  FROM events WHERE topic = 'shopdb.inventory.customers' AND event_ms IS NOT NULL
), s AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER w < 30000 THEN 0 ELSE 1 END AS is_start
  FROM cust_ev WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY event_ms, key, value)
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY id ORDER BY event_ms, key, value ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT id, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp((max(event_ms) + 30000) * 1000) AS session_end,
       count(*) AS events
FROM g GROUP BY id, sid
