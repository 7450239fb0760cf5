{customer_effects}
, ids AS (
  SELECT id, arg_max(struct_pack(is_set, op), (e.lsn, is_set)) AS s
  FROM (SELECT id, lsn, is_set, NULL AS op FROM effects WHERE is_set
        UNION ALL
        SELECT TRY_CAST(json_extract_string(b, '$.id') AS BIGINT), lsn, false, op FROM cust
        WHERE json_type(b) = 'OBJECT'
          AND (op = 'd' OR json_extract_string(b, '$.id') IS DISTINCT FROM json_extract_string(a, '$.id'))) e
  WHERE id IS NOT NULL GROUP BY id
), order_log AS (
  SELECT lsn, op, json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events WHERE topic = 'shopdb.inventory.orders' AND op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
), order_state AS (
  SELECT id, arg_max(struct_pack(is_set, purchaser), (lsn, is_set)) AS s
  FROM (SELECT TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) AS id, lsn, true AS is_set,
               TRY_CAST(json_extract_string(a, '$.purchaser') AS BIGINT) AS purchaser
        FROM order_log WHERE json_type(a) = 'OBJECT'
        UNION ALL
        SELECT TRY_CAST(json_extract_string(b, '$.id') AS BIGINT), lsn, false, NULL FROM order_log
        WHERE json_type(b) = 'OBJECT'
          AND (op = 'd' OR json_extract_string(b, '$.id') IS DISTINCT FROM json_extract_string(a, '$.id')))
  WHERE id IS NOT NULL GROUP BY id
), lineage AS ({key_lineage})
SELECT o.id AS order_id, o.s.purchaser AS purchaser,
       CASE WHEN o.s.purchaser IS NULL THEN 'missing' WHEN c.id IS NULL THEN 'unknown'
            WHEN c.s.op = 'd' THEN 'deleted' ELSE 'moved' END AS reason,
       CASE WHEN c.s.op <> 'd' THEN n.id END AS current_id
FROM order_state o LEFT JOIN ids c ON c.id = o.s.purchaser
LEFT JOIN lineage l ON l.id = o.s.purchaser LEFT JOIN ids n ON n.id = l.final_id AND n.s.is_set
WHERE o.s.is_set AND (c.id IS NULL OR NOT c.s.is_set)
