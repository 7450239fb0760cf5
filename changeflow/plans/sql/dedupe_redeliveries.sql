{change_events}
SELECT topic, arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset", count(*) AS copies
FROM events GROUP BY topic, key, value
