{change_events}
, d AS (
  SELECT topic, key, value, any_value(lsn) AS lsn, any_value(op) AS op, any_value(source_ts_ms) AS sts,
         any_value(event_ms) AS event_ms, any_value(json_extract(p, '$.before')) AS b, any_value(json_extract(p, '$.after')) AS a
  FROM events WHERE topic = 'shopdb.inventory.customers' GROUP BY topic, key, value
)
SELECT lsn, op, make_timestamp(sts * 1000) AS source_ts, event_ms AS ts_ms,
       CASE WHEN json_type(b) = 'OBJECT' THEN json_transform(b, '"MAP(VARCHAR, VARCHAR)"') END AS "before",
       CASE WHEN json_type(a) = 'OBJECT' THEN json_transform(a, '"MAP(VARCHAR, VARCHAR)"') END AS "after"
FROM d
WHERE TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) = 77 OR TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) = 77
