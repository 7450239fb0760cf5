WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS vtext
  FROM change_records
  WHERE regexp_full_match(topic, 'shopdb\.[^.]+\.[^.]+')
), classified AS (
  SELECT topic,
    CASE
      WHEN value IS NULL THEN 'tombstone'
      WHEN NOT json_valid(vtext) THEN 'not_json'
      WHEN json_type(vtext::JSON) <> 'OBJECT' OR json_type(vtext, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
      WHEN json_type(vtext, '$.payload.op') IS DISTINCT FROM 'VARCHAR' THEN 'no_op'
      WHEN json_extract_string(vtext, '$.payload.op') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
      WHEN NOT (
        (json_type(vtext, '$.payload.ts_ms') IN ('BIGINT', 'UBIGINT')
         OR (json_type(vtext, '$.payload.ts_ms') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(vtext, '$.payload.ts_ms'), '[0-9]+')))
        AND TRY_CAST(json_extract_string(vtext, '$.payload.ts_ms') AS BIGINT) BETWEEN 0 AND 253402300799999
      ) OR json_type(vtext, '$.payload.ts_ms') IS NULL THEN 'bad_ts'
      ELSE 'ok' END AS status
  FROM rec
)
SELECT topic, status, count(*) AS records FROM classified GROUP BY ALL
