WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", decode(value) AS v
  FROM change_records WHERE value IS NOT NULL AND regexp_full_match(topic, 'shopdb\.[^.]+\.[^.]+')
), described AS (
  SELECT topic, "timestamp",
         json_transform(json_extract(v, '$.schema.fields'), '[{"field": "VARCHAR", "fields": [{"field": "VARCHAR"}]}]') AS f
  FROM recs WHERE CASE WHEN json_valid(v) THEN json_type(v, '$.schema') END = 'OBJECT'
)
SELECT topic, list_sort(list_transform(list_filter(f, lambda x: x.field = 'after')[1].fields, lambda y: y.field)) AS row_fields,
       count(*) AS records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM described GROUP BY ALL
