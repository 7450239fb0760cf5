{customer_effects}
, win AS (
  SELECT id, arg_max(struct_pack(is_set, first_name, last_name, email, phone, lsn), (lsn, is_set)) AS w
  FROM effects WHERE id IS NOT NULL AND source_ts_ms <= 1741564800000 GROUP BY id
)
SELECT id, w.first_name, w.last_name, w.email, w.phone, w.lsn FROM win WHERE w.is_set
