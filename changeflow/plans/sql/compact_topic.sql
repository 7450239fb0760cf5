WITH r AS (SELECT DISTINCT topic, "partition", key, "offset", value FROM change_records WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, "partition", decode(key) AS key, "offset", decode(value) AS value FROM l WHERE rn = 1 AND value IS NOT NULL
