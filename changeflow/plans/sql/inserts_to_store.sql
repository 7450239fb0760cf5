{inserts}
SELECT DISTINCT topic, "partition", "offset", op, ts_ms, ts_s FROM ins
