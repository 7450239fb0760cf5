{customer_effects}
, one AS (
  SELECT id, lsn, arg_max(struct_pack(is_set, first_name, last_name, email, phone, source_ts_ms), is_set) AS e
  FROM effects WHERE id IS NOT NULL GROUP BY id, lsn
), seq AS (
  SELECT id, lsn, e.*, lead(e.source_ts_ms) OVER (PARTITION BY id ORDER BY lsn) AS next_ts FROM one
)
SELECT id, lsn, first_name, last_name, email, phone, make_timestamp(source_ts_ms * 1000) AS valid_from,
       make_timestamp(next_ts * 1000) AS valid_to, next_ts IS NULL AS is_current
FROM seq WHERE is_set
