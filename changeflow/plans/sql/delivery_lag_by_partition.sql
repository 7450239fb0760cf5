{change_events}
, recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", event_ms
  FROM events WHERE event_ms IS NOT NULL
)
SELECT topic, "partition", count(*) AS records,
       avg(epoch_ms("timestamp") - event_ms) AS avg_delivery_ms,
       max(epoch_ms("timestamp") - event_ms) AS max_delivery_ms
FROM recs GROUP BY ALL
