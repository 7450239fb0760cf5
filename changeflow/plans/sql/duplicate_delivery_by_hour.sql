{change_events}
, recs AS (SELECT * FROM rec WHERE regexp_full_match(topic, 'shopdb\.[^.]+\.[^.]+')),
hourly AS (SELECT topic, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour, count(*) AS records FROM recs GROUP BY ALL),
uniq AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM recs),
flagged AS (
  SELECT u.*, EXISTS (SELECT 1 FROM events e WHERE e.topic = u.topic AND e."partition" = u."partition"
                      AND e."offset" = u."offset") AS is_event
  FROM uniq u
), ranked AS (
  SELECT *, is_event AND row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") > 1 AS again
  FROM flagged
), counts AS (
  SELECT topic, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour, count(*) AS distinct_records,
         count(*) FILTER (WHERE again) AS redeliveries
  FROM ranked GROUP BY ALL
)
SELECT h.topic, h.hour, h.records, h.records - c.distinct_records AS repeated_rows, c.redeliveries
FROM hourly h JOIN counts c ON h.topic = c.topic AND h.hour = c.hour
