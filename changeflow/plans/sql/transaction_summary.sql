{change_events}
, tx AS (
  SELECT d.*, CASE WHEN json_type(decode(value), '$.payload.source.txId') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(decode(value), '$.payload.source.txId') AS BIGINT) END AS tx_id
  FROM distinct_events d WHERE op IN ('c', 'u', 'd')
)
SELECT tx_id, count(*) AS events, list_sort(list_distinct(list(schema_name || '.' || table_name))) AS tables,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn, make_timestamp(max(source_ts_ms) * 1000) AS commit_ts
FROM tx WHERE tx_id IS NOT NULL GROUP BY tx_id
