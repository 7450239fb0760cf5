{customer_effects}
, copy AS (SELECT DISTINCT id, first_name, last_name, email, phone FROM customer_snapshots WHERE version = 3),
taken AS (SELECT max(epoch_ms(taken_at::TIMESTAMP)) AS ms FROM customer_snapshots WHERE version = 3),
win AS (
  SELECT id, arg_max(struct_pack(is_set, first_name, last_name, email, phone), (lsn, is_set)) AS w
  FROM effects, taken WHERE id IS NOT NULL AND source_ts_ms <= taken.ms GROUP BY id
), replica AS (SELECT id, w.first_name, w.last_name, w.email, w.phone FROM win WHERE w.is_set),
j AS (
  SELECT coalesce(c.id, r.id) AS id, c.id IS NOT NULL AS in_c, r.id IS NOT NULL AS in_r,
         list_filter(['email', 'first_name', 'last_name', 'phone'], lambda x: CASE x
             WHEN 'first_name' THEN c.first_name IS DISTINCT FROM r.first_name
             WHEN 'last_name' THEN c.last_name IS DISTINCT FROM r.last_name
             WHEN 'email' THEN c.email IS DISTINCT FROM r.email
             ELSE c.phone IS DISTINCT FROM r.phone END) AS diffs
  FROM copy c FULL OUTER JOIN replica r ON c.id = r.id
)
SELECT id, CASE WHEN NOT in_r THEN 'missing_in_replica' WHEN NOT in_c THEN 'missing_in_snapshot' ELSE 'different' END AS status,
       CASE WHEN in_c AND in_r THEN diffs ELSE []::VARCHAR[] END AS diff_columns
FROM j WHERE NOT in_c OR NOT in_r OR len(diffs) > 0
