{change_events}
, hourly AS (
  SELECT schema_name, table_name, make_timestamp(source_ts_ms // 3600000 * 3600000 * 1000) AS hour,
         sum(CASE WHEN op IN ('c', 'r') THEN 1 WHEN op = 'd' THEN -1 ELSE 0 END)::BIGINT AS net
  FROM distinct_events WHERE source_ts_ms IS NOT NULL GROUP BY ALL
)
SELECT schema_name, table_name, hour, net,
       sum(net) OVER (PARTITION BY schema_name, table_name ORDER BY hour)::BIGINT AS running
FROM hourly
