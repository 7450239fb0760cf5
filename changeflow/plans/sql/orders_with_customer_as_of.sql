{customer_effects}
, orders AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(p, '$.after.id') AS BIGINT) AS order_id, lsn,
         TRY_CAST(json_extract_string(p, '$.after.purchaser') AS BIGINT) AS purchaser
  FROM events WHERE topic = 'shopdb.inventory.orders' AND op = 'c' AND lsn IS NOT NULL
), eff AS (SELECT id, lsn AS eff_lsn, is_set, email, last_name FROM effects WHERE id IS NOT NULL)
SELECT o.order_id, o.lsn AS order_lsn, o.purchaser,
       CASE WHEN e.is_set THEN e.email END AS customer_email,
       CASE WHEN e.is_set THEN e.last_name END AS customer_last_name
FROM orders o ASOF LEFT JOIN eff e ON o.purchaser = e.id AND o.lsn > e.eff_lsn
WHERE o.order_id IS NOT NULL
