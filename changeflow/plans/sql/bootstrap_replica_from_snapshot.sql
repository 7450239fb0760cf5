{customer_effects}
, copy AS (SELECT DISTINCT id, first_name, last_name, email, phone FROM customer_snapshots WHERE version = 1),
taken AS (SELECT max(epoch_ms(taken_at::TIMESTAMP)) AS ms FROM customer_snapshots WHERE version = 1),
win AS (
  SELECT id, arg_max(struct_pack(is_set, first_name, last_name, email, phone, lsn), (lsn, is_set)) AS w
  FROM effects, taken WHERE id IS NOT NULL AND source_ts_ms > taken.ms GROUP BY id
)
SELECT id, w.first_name, w.last_name, w.email, w.phone, w.lsn FROM win WHERE w.is_set
UNION ALL
SELECT id, first_name, last_name, email, phone, NULL::BIGINT FROM copy WHERE id NOT IN (SELECT id FROM win)
