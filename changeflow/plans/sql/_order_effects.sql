{change_events}
, log AS (
  SELECT lsn, op, source_ts_ms, json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events
  WHERE topic = 'shopdb.inventory.orders' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
), eff AS (
  SELECT TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) AS id, lsn, source_ts_ms, true AS is_set,
         TRY_CAST(json_extract_string(a, '$.order_date') AS INTEGER) AS order_date,
         TRY_CAST(json_extract_string(a, '$.purchaser') AS BIGINT) AS purchaser,
         TRY_CAST(json_extract_string(a, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(json_extract_string(a, '$.product_id') AS BIGINT) AS product_id
  FROM log WHERE json_type(a) = 'OBJECT'
  UNION ALL
  SELECT TRY_CAST(json_extract_string(b, '$.id') AS BIGINT), lsn, source_ts_ms, false, NULL, NULL, NULL, NULL
  FROM log
  WHERE json_type(b) = 'OBJECT' AND (op = 'd' OR json_extract_string(b, '$.id') IS DISTINCT FROM json_extract_string(a, '$.id'))
)
