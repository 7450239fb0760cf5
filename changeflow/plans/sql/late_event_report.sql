{change_events}
, recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", event_ms
  FROM events WHERE event_ms IS NOT NULL
), seen AS (
  SELECT *, max(event_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp
  FROM recs
)
SELECT topic, "partition", "offset", make_timestamp(event_ms * 1000) AS event_time,
       make_timestamp(mp * 1000) AS max_prior_event_time, mp - event_ms AS lateness_ms
FROM seen WHERE mp - event_ms > 10000
