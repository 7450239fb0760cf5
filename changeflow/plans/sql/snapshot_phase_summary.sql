{change_events}
, r AS (
  SELECT topic, key, value, any_value(source_ts_ms) AS ts, any_value(json_extract_string(p, '$.source.snapshot')) AS snap,
         any_value(lsn) AS lsn
  FROM events WHERE op = 'r' GROUP BY topic, key, value
)
SELECT topic, count(*) AS events, make_timestamp(min(ts) * 1000) AS first_source_ts,
       make_timestamp(max(ts) * 1000) AS last_source_ts, count(*) FILTER (WHERE snap = 'first') AS marked_first,
       count(*) FILTER (WHERE snap = 'last') AS marked_last, count(DISTINCT lsn) AS distinct_lsn
FROM r GROUP BY topic
