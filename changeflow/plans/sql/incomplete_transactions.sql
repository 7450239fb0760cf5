{change_events}
, markers AS (
  SELECT json_extract_string(decode(value), '$.status') AS status, json_extract_string(decode(value), '$.id') AS id,
         TRY_CAST(json_extract_string(decode(value), '$.event_count') AS BIGINT) AS event_count
  FROM change_records
  WHERE topic = 'shopdb.transaction' AND value IS NOT NULL AND json_valid(decode(value))
), ends AS (
  SELECT id AS transaction_id, max(event_count) AS expected FROM markers
  WHERE status = 'END' AND id IS NOT NULL GROUP BY id
), tx AS (
  SELECT topic, key, value, any_value(json_extract_string(p, '$.transaction.id')) AS tid
  FROM events GROUP BY topic, key, value
), found AS (SELECT tid AS transaction_id, count(*) AS found FROM tx WHERE tid IS NOT NULL GROUP BY tid),
both_sides AS (
  SELECT coalesce(e.transaction_id, f.transaction_id) AS transaction_id, e.expected,
         coalesce(f.found, 0) AS found, e.transaction_id IS NOT NULL AS has_end
  FROM ends e FULL OUTER JOIN found f ON e.transaction_id = f.transaction_id
)
SELECT transaction_id, expected, found,
       CASE WHEN NOT has_end AND found > 0 THEN 'no_end' WHEN found < expected THEN 'missing_events'
            WHEN found > expected THEN 'extra_events' END AS status
FROM both_sides
WHERE (NOT has_end AND found > 0) OR found < expected OR found > expected
