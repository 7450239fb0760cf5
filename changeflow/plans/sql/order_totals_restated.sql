{order_effects}
, days AS (
  SELECT DISTINCT source_ts_ms // 86400000 AS day FROM eff WHERE source_ts_ms IS NOT NULL
), known AS (
  -- Every day's table of orders, built anew from all changes up to that day.
  SELECT d.day, e.id, arg_max(struct_pack(is_set, order_date, quantity), (lsn, is_set)) AS r
  FROM days d JOIN eff e ON e.source_ts_ms // 86400000 <= d.day WHERE e.id IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT day, r.order_date AS order_date, count(*) AS orders, coalesce(sum(r.quantity), 0)::BIGINT AS units
  FROM known WHERE r.is_set AND r.order_date IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT day, order_date, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units
  FROM days CROSS JOIN (SELECT DISTINCT order_date FROM totals) LEFT JOIN totals USING (day, order_date)
), steps AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(units, 1, 0) OVER w AS units_before
  FROM grid WINDOW w AS (PARTITION BY order_date ORDER BY day)
)
SELECT DATE '1970-01-01' + order_date AS order_date, DATE '1970-01-01' + day::INTEGER AS known_on, orders, units
FROM steps WHERE orders <> orders_before OR units <> units_before
