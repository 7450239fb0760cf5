{change_events}
, cust AS (
  SELECT key, lsn, any_value(op) AS op, any_value(json_extract(p, '$.before')) AS b,
         any_value(json_extract(p, '$.after')) AS a
  FROM events
  WHERE topic = 'shopdb.inventory.customers' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
  GROUP BY key, lsn
), owned AS (
  SELECT *, CASE WHEN json_type(a) = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.id') AS BIGINT)
                 ELSE TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) END AS id
  FROM cust
), seq AS (
  SELECT *, lag(a) OVER w AS prev_a, lag(lsn) OVER w AS prev_lsn
  FROM owned WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY lsn, key)
), diffs AS (
  SELECT id, lsn, prev_lsn,
         list_sort(list_filter(['id', 'first_name', 'last_name', 'email', 'phone'],
             lambda c: json_extract_string(b, '$.' || c) IS DISTINCT FROM json_extract_string(prev_a, '$.' || c))) AS diff_columns
  FROM seq WHERE op IN ('u', 'd') AND json_type(prev_a) = 'OBJECT'
)
SELECT id, lsn, prev_lsn, diff_columns FROM diffs WHERE len(diff_columns) > 0
