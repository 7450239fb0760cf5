{change_events}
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
  WHERE json_type(b) = 'OBJECT' AND (op = 'd' )
)
, steps AS (
  SELECT warehouse_id, product_id, lsn, arg_max(struct_pack(is_set, quantity, source_ts_ms), is_set) AS e
  FROM stock_effects
  WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND (NOT is_set OR quantity IS NOT NULL) GROUP BY ALL
), marked AS (
  -- Changes above 0 and removals end a period, so their running count numbers the periods.
  SELECT *, e.is_set AND e.quantity <= 0 AS is_out,
         count(*) FILTER (WHERE NOT (e.is_set AND e.quantity <= 0)) OVER w AS part,
         min(CASE WHEN NOT (e.is_set AND e.quantity <= 0) THEN lsn END) OVER (
           PARTITION BY warehouse_id, product_id ORDER BY lsn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_lsn
  FROM steps WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY lsn)
), periods AS (
  SELECT warehouse_id, product_id, part, any_value(end_lsn) AS end_lsn, min(lsn) AS from_lsn,
         arg_min(e.source_ts_ms, lsn) AS began, min(e.quantity) AS lowest_quantity
  FROM marked WHERE is_out GROUP BY warehouse_id, product_id, part
)
SELECT p.warehouse_id, p.product_id, from_lsn, make_timestamp(began * 1000) AS out_from,
       make_timestamp(s.e.source_ts_ms * 1000) AS out_to, lowest_quantity
FROM periods p LEFT JOIN steps s
  ON s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id AND s.lsn = p.end_lsn
