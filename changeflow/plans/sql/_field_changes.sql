{change_events}
, u AS (
  SELECT topic, key, value, any_value(schema_name) AS s, any_value(table_name) AS t, any_value(key_text) AS k,
         any_value(lsn) AS lsn, any_value(source_ts_ms) AS sts,
         any_value(json_extract(p, '$.before')) AS b, any_value(json_extract(p, '$.after')) AS a
  FROM events WHERE op = 'u' GROUP BY topic, key, value
), uu AS (
  SELECT * FROM u WHERE json_type(b) = 'OBJECT' AND json_type(a) = 'OBJECT'
), cols AS (
  SELECT *, unnest(list_distinct(list_concat(json_keys(b), json_keys(a)))) AS column_name FROM uu
), changes AS (
  SELECT *, json_extract_string(b, '$."' || column_name || '"') AS old_value,
         json_extract_string(a, '$."' || column_name || '"') AS new_value
  FROM cols
)
