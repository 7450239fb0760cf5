{change_events}
, created AS (
  SELECT TRY_CAST(json_extract_string(p, '$.after.id') AS BIGINT) AS id, min(event_ms // 86400000) AS day
  FROM events WHERE topic = 'shopdb.inventory.customers' AND op = 'c' AND event_ms IS NOT NULL GROUP BY 1
), ordered AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(p, '$.after.purchaser') AS BIGINT) AS id, event_ms // 86400000 AS day
  FROM events WHERE topic = 'shopdb.inventory.orders' AND op = 'c' AND event_ms IS NOT NULL
), sizes AS (SELECT day, count(*) AS customers FROM created WHERE id IS NOT NULL GROUP BY day)
, active AS (
  SELECT c.day, o.day - c.day AS days_after, count(*) AS n
  FROM created c JOIN ordered o ON o.id = c.id AND o.day >= c.day GROUP BY ALL
), steps AS (SELECT day, days_after FROM active UNION SELECT day, 0 FROM sizes)
SELECT DATE '1970-01-01' + day::INTEGER AS created_day, days_after::INTEGER AS days_after, customers, coalesce(n, 0) AS ordering_customers
FROM steps JOIN sizes USING (day) LEFT JOIN active USING (day, days_after)
