SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp"
FROM change_records WHERE topic = 'shopdb.inventory.customers'
