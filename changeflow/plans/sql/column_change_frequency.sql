{field_changes}
, per_col AS (
  SELECT s, t, column_name, count(*) AS changes FROM changes WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL
), totals AS (SELECT s, t, count(*) AS n FROM uu GROUP BY ALL)
SELECT p.s AS schema_name, p.t AS table_name, column_name, changes, changes / n AS share
FROM per_col p JOIN totals x ON p.s IS NOT DISTINCT FROM x.s AND p.t IS NOT DISTINCT FROM x.t
