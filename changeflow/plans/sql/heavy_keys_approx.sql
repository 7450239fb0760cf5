{change_events}
, per_key AS (
  SELECT schema_name, table_name, key_text AS key, count(*) AS n
  FROM distinct_events WHERE key_text IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY schema_name, table_name) AS share FROM per_key
)
SELECT schema_name, table_name, key, n::DOUBLE AS est_events FROM shares WHERE share >= 0.01
