{change_events}
, s AS (SELECT *, json_extract_string(p, '$.source.sequence') AS seq FROM events)
SELECT topic, "partition", "offset",
       json_extract_string(p, '$.source.version') AS source_version,
       json_extract_string(p, '$.source.connector') AS source_connector,
       json_extract_string(p, '$.source.name') AS source_name,
       source_ts_ms,
       json_extract_string(p, '$.source.snapshot') AS source_snapshot,
       json_extract_string(p, '$.source.db') AS source_db,
       schema_name AS source_schema, table_name AS source_table,
       TRY_CAST(json_extract_string(p, '$.source.txId') AS BIGINT) AS source_txid,
       lsn AS source_lsn,
       TRY_CAST(json_extract_string(p, '$.source.xmin') AS BIGINT) AS source_xmin,
       CASE WHEN seq IS NOT NULL AND json_valid(seq) AND json_type(seq) = 'ARRAY'
            THEN json_transform(seq, '["VARCHAR"]') END AS sequence,
       json_extract_string(p, '$.transaction.id') AS transaction_id,
       TRY_CAST(json_extract_string(p, '$.transaction.total_order') AS BIGINT) AS total_order,
       TRY_CAST(json_extract_string(p, '$.transaction.data_collection_order') AS BIGINT) AS data_collection_order
FROM s
