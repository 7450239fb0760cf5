{inserts}
SELECT op, ts_ms, ts_s FROM ins
