WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS vtext
  FROM change_records
  WHERE value IS NOT NULL AND regexp_full_match(topic, 'shopdb\.[^.]+\.[^.]+')
), classified AS (
  SELECT topic, "partition", "offset", vtext AS value,
    CASE
      WHEN NOT json_valid(vtext) THEN 'not_json'
      WHEN json_type(vtext::JSON) <> 'OBJECT' OR json_type(vtext, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
      WHEN json_type(vtext, '$.payload.op') IS DISTINCT FROM 'VARCHAR' THEN 'no_op'
      WHEN json_extract_string(vtext, '$.payload.op') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
      WHEN json_type(vtext, '$.payload.ts_ms') IS NULL OR NOT (
        (json_type(vtext, '$.payload.ts_ms') IN ('BIGINT', 'UBIGINT')
         OR (json_type(vtext, '$.payload.ts_ms') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(vtext, '$.payload.ts_ms'), '[0-9]+')))
        AND TRY_CAST(json_extract_string(vtext, '$.payload.ts_ms') AS BIGINT) BETWEEN 0 AND 253402300799999
      ) THEN 'bad_ts'
    END AS reason
  FROM rec
)
SELECT topic, "partition", "offset", reason, value FROM classified WHERE reason IS NOT NULL
