{change_events}
, per_key AS (
  SELECT schema_name, table_name, key_text AS key, count(*) AS changes
  FROM distinct_events WHERE key_text IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY changes DESC, key) AS rank
  FROM per_key
)
SELECT schema_name, table_name, rank::INTEGER AS rank, key, changes FROM ranked WHERE rank <= 10
