{change_events}
, recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM events)
SELECT topic, any_value(key_text) AS key, any_value(lsn) AS lsn, any_value(op) AS op, count(*) AS copies,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM recs GROUP BY topic, key, value HAVING count(*) >= 2
