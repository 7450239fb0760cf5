{change_events}
SELECT schema_name, table_name, op, count(*) AS events, sum(copies)::BIGINT AS records
FROM distinct_events GROUP BY ALL
