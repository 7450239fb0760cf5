{change_events}
, ins AS (
  SELECT topic, "partition", "offset", op, json_extract_string(p, '$.ts_ms') AS ts_ms, event_ms,
         make_timestamp(event_ms * 1000) AS ts_s
  FROM events WHERE topic = 'shopdb.inventory.customers' AND op = 'c'
)
