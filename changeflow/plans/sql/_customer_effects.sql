{change_events}
, cust AS (
  SELECT lsn, op, source_ts_ms, key, json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events
  WHERE topic = 'shopdb.inventory.customers' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
), effects AS (
  SELECT TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) AS id, lsn, source_ts_ms, true AS is_set,
         json_extract_string(a, '$.first_name') AS first_name, json_extract_string(a, '$.last_name') AS last_name,
         json_extract_string(a, '$.email') AS email, json_extract_string(a, '$.phone') AS phone
  FROM cust WHERE json_type(a) = 'OBJECT'
  UNION ALL
  SELECT TRY_CAST(json_extract_string(b, '$.id') AS BIGINT), lsn, source_ts_ms, false, NULL, NULL, NULL, NULL
  FROM cust
  WHERE json_type(b) = 'OBJECT'
    AND (op = 'd' OR json_extract_string(b, '$.id') IS DISTINCT FROM json_extract_string(a, '$.id'))
)
