{change_events}
, decoded AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", schema_name, table_name, op,
         make_timestamp(event_ms * 1000) AS event_time, make_timestamp(source_ts_ms * 1000) AS source_ts, lsn,
         CASE WHEN json_type(p, '$.source.txId') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(p, '$.source.txId') AS BIGINT) END AS tx_id,
         CASE WHEN json_type(p, '$.before') = 'OBJECT'
              THEN json_transform(json_extract(p, '$.before'), '"MAP(VARCHAR, VARCHAR)"') END AS "before",
         CASE WHEN json_type(p, '$.after') = 'OBJECT'
              THEN json_transform(json_extract(p, '$.after'), '"MAP(VARCHAR, VARCHAR)"') END AS "after"
  FROM events WHERE op IN ('c', 'u', 'd', 'r')
)
