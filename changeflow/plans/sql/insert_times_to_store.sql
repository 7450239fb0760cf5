{inserts}
SELECT DISTINCT topic, "partition", "offset", ts_s AS time FROM ins
