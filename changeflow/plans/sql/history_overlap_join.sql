{order_effects}
, stock_log AS (
  SELECT lsn, op, source_ts_ms, json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events
  WHERE topic = 'shopdb.inventory.stock' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL AND source_ts_ms IS NOT NULL
), stock_effects AS (
  SELECT TRY_CAST(json_extract_string(a, '$.warehouse_id') AS INTEGER) AS warehouse_id,
         TRY_CAST(json_extract_string(a, '$.product_id') AS BIGINT) AS product_id, lsn, source_ts_ms, true AS is_set,
         TRY_CAST(json_extract_string(a, '$.quantity') AS INTEGER) AS quantity
  FROM stock_log WHERE json_type(a) = 'OBJECT'
  UNION ALL
  SELECT TRY_CAST(json_extract_string(b, '$.warehouse_id') AS INTEGER), TRY_CAST(json_extract_string(b, '$.product_id') AS BIGINT),
         lsn, source_ts_ms, false, NULL
  FROM stock_log
  WHERE json_type(b) = 'OBJECT' AND (op = 'd' OR json_extract_string(b, '$.warehouse_id') IS DISTINCT FROM json_extract_string(a, '$.warehouse_id')
                                                OR json_extract_string(b, '$.product_id') IS DISTINCT FROM json_extract_string(a, '$.product_id'))
)
, order_steps AS (
  SELECT id, lsn, arg_max(struct_pack(is_set, product_id, quantity, source_ts_ms), is_set) AS e
  FROM eff WHERE id IS NOT NULL AND source_ts_ms IS NOT NULL GROUP BY ALL
), o AS (
  SELECT *, lead(lsn) OVER w AS next_lsn, lead(e.source_ts_ms) OVER w AS next_ms
  FROM order_steps WINDOW w AS (PARTITION BY id ORDER BY lsn)
), stock_steps AS (
  SELECT warehouse_id, product_id, lsn, arg_max(struct_pack(is_set, quantity, source_ts_ms), is_set) AS e
  FROM stock_effects WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, lead(lsn) OVER w AS next_lsn, lead(e.source_ts_ms) OVER w AS next_ms
  FROM stock_steps WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY lsn)
)
SELECT o.id AS order_id, o.lsn AS order_lsn, s.warehouse_id, s.lsn AS stock_lsn, s.product_id,
       o.e.quantity AS order_quantity, s.e.quantity AS stock_quantity,
       make_timestamp(greatest(o.e.source_ts_ms, s.e.source_ts_ms) * 1000) AS covered_from,
       make_timestamp(least(o.next_ms, s.next_ms) * 1000) AS covered_to
FROM o JOIN s ON o.e.product_id = s.product_id AND s.e.quantity >= o.e.quantity
  AND o.lsn < coalesce(s.next_lsn, 9223372036854775807) AND s.lsn < coalesce(o.next_lsn, 9223372036854775807)
WHERE o.e.is_set AND s.e.is_set
