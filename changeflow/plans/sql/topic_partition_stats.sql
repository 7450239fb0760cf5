WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n, bool_or(value IS NULL) AS tomb,
         max(coalesce(octet_length(value), 0)) AS bytes, min("timestamp") AS tmin, max("timestamp") AS tmax
  FROM change_records GROUP BY ALL
)
SELECT topic, "partition", sum(n)::BIGINT AS "rows", count(*) AS distinct_offsets, min("offset") AS min_offset,
       max("offset") AS max_offset, min(tmin) AS min_timestamp, max(tmax) AS max_timestamp,
       count(*) FILTER (WHERE tomb) AS tombstones, sum(bytes)::BIGINT AS value_bytes
FROM per_offset GROUP BY ALL
