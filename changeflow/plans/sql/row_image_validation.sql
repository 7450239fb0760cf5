{change_events}
, recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", op,
         coalesce(table_name, split_part(topic, '.', 3)) AS tbl,
         json_type(p, '$.before') = 'OBJECT' AS has_b, json_type(p, '$.after') = 'OBJECT' AS has_a,
         json_extract(p, '$.before') AS b, json_extract(p, '$.after') AS a
  FROM events
), required AS (
  SELECT * FROM (VALUES ('customers', ['id', 'first_name', 'last_name', 'email']),
                        ('orders', ['id', 'order_date', 'purchaser', 'quantity', 'product_id']),
                        ('stock', ['warehouse_id', 'product_id', 'quantity'])) AS t(tbl, cols)
), problems AS (
  SELECT topic, "partition", "offset", 'shape' AS problem FROM recs
  WHERE (op IN ('c', 'r') AND (NOT coalesce(has_a, false) OR coalesce(has_b, false)))
     OR (op = 'd' AND (NOT coalesce(has_b, false) OR coalesce(has_a, false)))
     OR (op = 'u' AND (NOT coalesce(has_b, false) OR NOT coalesce(has_a, false)))
  UNION ALL
  SELECT topic, "partition", "offset", 'unknown_op' FROM recs WHERE op NOT IN ('c', 'u', 'd', 'r')
  UNION ALL
  SELECT topic, "partition", "offset", 'missing:' || c FROM (
    SELECT r.*, unnest(q.cols) AS c FROM recs r JOIN required q ON r.tbl = q.tbl
  ) WHERE (coalesce(has_b, false) AND json_extract_string(b, '$.' || c) IS NULL)
       OR (coalesce(has_a, false) AND json_extract_string(a, '$.' || c) IS NULL)
)
SELECT * FROM problems
