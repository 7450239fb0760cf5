{change_events}
, recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", lsn
  FROM events WHERE op IN ('c', 'u', 'd') AND lsn IS NOT NULL
), seen AS (
  SELECT *, max(lsn) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_lsn
  FROM recs
)
SELECT topic, "partition", "offset", lsn, max_prior_lsn FROM seen WHERE lsn < max_prior_lsn
