{change_events}
, recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, key_text, value
  FROM rec WHERE regexp_full_match(topic, 'shopdb\.[^.]+\.[^.]+')
), flagged AS (
  SELECT r.*, r.value IS NULL AS is_tomb,
         EXISTS (SELECT 1 FROM events e WHERE e.topic = r.topic AND e."partition" = r."partition"
                 AND e."offset" = r."offset" AND e.op = 'd') AS is_delete
  FROM recs r
), seq AS (
  SELECT *, lead(is_tomb) OVER w AS next_tomb, lag(is_delete) OVER w AS prev_delete
  FROM flagged WINDOW w AS (PARTITION BY topic, "partition", key ORDER BY "offset")
)
SELECT topic, "partition", "offset", key_text AS key,
       CASE WHEN is_delete AND NOT coalesce(next_tomb, false) THEN 'delete_without_tombstone'
            ELSE 'tombstone_without_delete' END AS issue
FROM seq
WHERE (is_delete AND NOT coalesce(next_tomb, false)) OR (is_tomb AND NOT coalesce(prev_delete, false))
