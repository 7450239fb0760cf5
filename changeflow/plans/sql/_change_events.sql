-- Change events of the change log, one row per record row, decoded with DuckDB's JSON functions.
WITH rec AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS vtext
  FROM change_records
), obj AS (
  SELECT *, json_extract(vtext, '$.payload') AS p
  FROM rec
  WHERE vtext IS NOT NULL AND regexp_full_match(topic, 'shopdb\.[^.]+\.[^.]+')
    AND json_valid(vtext) AND json_type(vtext::JSON) = 'OBJECT'
), ev AS (
  SELECT *,
         json_extract_string(p, '$.op') AS op,
         json_extract_string(p, '$.source.schema') AS schema_name,
         json_extract_string(p, '$.source.table') AS table_name,
         CASE WHEN json_type(p, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(p, '$.ts_ms') = 'VARCHAR' AND regexp_full_match(json_extract_string(p, '$.ts_ms'), '[0-9]+'))
              THEN TRY_CAST(json_extract_string(p, '$.ts_ms') AS BIGINT) END AS ts_raw,
         CASE WHEN json_type(p, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(p, '$.source.ts_ms') AS BIGINT) END AS source_ts_ms,
         CASE WHEN json_type(p, '$.source.lsn') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(p, '$.source.lsn') AS BIGINT) END AS lsn
  FROM obj
  WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.op') = 'VARCHAR'
), events AS (
  SELECT *, CASE WHEN ts_raw >= 0 AND ts_raw < 253402300800000 THEN ts_raw END AS event_ms
  FROM ev
), distinct_events AS (
  SELECT topic, key, value, any_value(key_text) AS key_text, any_value(op) AS op,
         any_value(schema_name) AS schema_name, any_value(table_name) AS table_name,
         any_value(event_ms) AS event_ms, any_value(source_ts_ms) AS source_ts_ms, any_value(lsn) AS lsn,
         count(*) AS copies
  FROM events GROUP BY topic, key, value
)
