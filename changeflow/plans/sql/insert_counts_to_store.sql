{inserts}
, w AS (SELECT event_ms // 10000 * 10000 AS s FROM ins WHERE event_ms IS NOT NULL)
SELECT struct_pack(start := make_timestamp(s * 1000), "end" := make_timestamp((s + 10000) * 1000)) AS "window",
       count(*) AS "count"
FROM w
WHERE s + 10000 <= (SELECT max(event_ms) - 10000 FROM ins WHERE event_ms IS NOT NULL)
GROUP BY s
