WITH RECURSIVE recs AS (
  SELECT decode(value) AS v FROM change_records
  WHERE value IS NOT NULL AND regexp_full_match(topic, 'shopdb\.inventory\.customers')
), payloads AS (
  SELECT json_extract(v, '$.payload') AS p FROM recs
  WHERE CASE WHEN json_valid(v) THEN json_type(v, '$.payload') END = 'OBJECT'
), moves AS (
  SELECT TRY_CAST(json_extract_string(p, '$.before.id') AS BIGINT) AS src,
         TRY_CAST(json_extract_string(p, '$.after.id') AS BIGINT) AS dst,
         CASE WHEN json_type(p, '$.source.lsn') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(p, '$.source.lsn') AS BIGINT) END AS lsn
  FROM payloads WHERE json_type(p, '$.op') = 'VARCHAR'
), m AS (
  SELECT src, arg_max(dst, (lsn, dst)) AS dst FROM moves
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY src
), walk AS (
  SELECT src AS id, dst AS cur, 1 AS hops, [src] AS seen, false AS cyc FROM m
  UNION ALL
  SELECT w.id, m.dst, w.hops + 1, list_append(w.seen, w.cur), list_contains(list_append(w.seen, w.cur), m.dst)
  FROM walk w JOIN m ON m.src = w.cur WHERE NOT w.cyc
)
SELECT id, CASE WHEN NOT bool_or(cyc) THEN arg_max(cur, hops) END AS final_id,
       CASE WHEN NOT bool_or(cyc) THEN max(hops)::INTEGER END AS hops
FROM walk GROUP BY id
