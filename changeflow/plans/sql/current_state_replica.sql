{change_events}
, cust AS (
  SELECT lsn, op, json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events
  WHERE topic = 'shopdb.inventory.customers' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
), effects AS (
  SELECT TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) AS id, lsn, true AS is_set,
         json_extract_string(a, '$.first_name') AS first_name, json_extract_string(a, '$.last_name') AS last_name,
         json_extract_string(a, '$.email') AS email, json_extract_string(a, '$.phone') AS phone
  FROM cust WHERE a IS NOT NULL AND json_type(a) = 'OBJECT'
  UNION ALL
  SELECT TRY_CAST(json_extract_string(b, '$.id') AS BIGINT), lsn, false, NULL, NULL, NULL, NULL
  FROM cust
  WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
    AND (op = 'd' OR json_extract_string(b, '$.id') IS DISTINCT FROM json_extract_string(a, '$.id'))
), win AS (
  SELECT id, arg_max(struct_pack(is_set, first_name, last_name, email, phone, lsn), (lsn, is_set)) AS w
  FROM effects WHERE id IS NOT NULL GROUP BY id
)
SELECT id, w.first_name, w.last_name, w.email, w.phone, w.lsn FROM win WHERE w.is_set
