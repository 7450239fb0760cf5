{change_events}
, lifecycle AS (
  SELECT d.*, (SELECT max(e."offset") FROM events e WHERE e.topic = d.topic AND e.key IS NOT DISTINCT FROM d.key
                AND e.value = d.value) AS last_offset
  FROM distinct_events d WHERE key_text IS NOT NULL AND lsn IS NOT NULL
)
SELECT schema_name, table_name, key_text AS key,
       make_timestamp(min(source_ts_ms) * 1000) AS first_source_ts,
       make_timestamp(max(source_ts_ms) * 1000) AS last_source_ts,
       count(*) AS events, arg_max(op, (lsn, last_offset)) AS last_op,
       coalesce(arg_max(op, (lsn, last_offset)) = 'd', false) AS deleted
FROM lifecycle GROUP BY ALL
