{change_events}
SELECT topic, "partition", "offset", op,
       CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' WHEN 'r' THEN 'snapshot' END AS kind,
       CASE WHEN json_type(p, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                 OR (json_type(p, '$.ts_ms') = 'VARCHAR' AND regexp_full_match(json_extract_string(p, '$.ts_ms'), '[0-9]+'))
            THEN TRY_CAST(json_extract_string(p, '$.ts_ms') AS BIGINT) END AS ts_ms,
       TRY_CAST(json_extract_string(p, '$.before.id') AS BIGINT) AS before_id,
       json_extract_string(p, '$.before.first_name') AS before_first_name,
       json_extract_string(p, '$.before.last_name') AS before_last_name,
       json_extract_string(p, '$.before.email') AS before_email,
       json_extract_string(p, '$.before.phone') AS before_phone,
       TRY_CAST(json_extract_string(p, '$.after.id') AS BIGINT) AS after_id,
       json_extract_string(p, '$.after.first_name') AS after_first_name,
       json_extract_string(p, '$.after.last_name') AS after_last_name,
       json_extract_string(p, '$.after.email') AS after_email,
       json_extract_string(p, '$.after.phone') AS after_phone
FROM events WHERE topic = 'shopdb.inventory.customers'
