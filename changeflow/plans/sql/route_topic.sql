{change_events}
SELECT topic, "partition", "offset", 'shopdb.' || schema_name || '.' || table_name AS routed_topic,
       ('shopdb.' || schema_name || '.' || table_name) = topic AS matches
FROM events
