{change_events}
, st AS (
  SELECT lsn, op, json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events
  WHERE topic = 'shopdb.inventory.stock' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
    AND source_ts_ms <= 1742169600000
), eff AS (
  SELECT TRY_CAST(json_extract_string(a, '$.warehouse_id') AS INTEGER) AS warehouse_id,
         TRY_CAST(json_extract_string(a, '$.product_id') AS BIGINT) AS product_id, lsn, true AS is_set,
         TRY_CAST(json_extract_string(a, '$.quantity') AS INTEGER) AS quantity
  FROM st WHERE json_type(a) = 'OBJECT'
  UNION ALL
  SELECT TRY_CAST(json_extract_string(b, '$.warehouse_id') AS INTEGER), TRY_CAST(json_extract_string(b, '$.product_id') AS BIGINT),
         lsn, false, NULL
  FROM st WHERE op = 'd' AND json_type(b) = 'OBJECT'
), win AS (
  SELECT warehouse_id, product_id, arg_max(struct_pack(is_set, quantity, lsn), (lsn, is_set)) AS w
  FROM eff WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT warehouse_id, product_id, w.quantity, w.lsn FROM win WHERE w.is_set
