WITH offs AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records),
seq AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM offs
)
SELECT topic, "partition", prev AS after_offset, "offset" AS next_offset, "offset" - prev - 1 AS missing
FROM seq WHERE "offset" - prev > 1
