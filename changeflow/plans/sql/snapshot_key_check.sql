WITH c AS (
  SELECT 'customers' AS table_name, version, count(*) AS "rows",
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_snapshots s WHERE s.version = x.version)) AS distinct_rows,
         count(DISTINCT id) AS distinct_keys,
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM customer_snapshots s WHERE s.version = x.version)
                                GROUP BY id HAVING count(*) > 1)) AS conflicting_keys
  FROM customer_snapshots x GROUP BY version
), s AS (
  SELECT 'stock' AS table_name, version, count(*) AS "rows",
         (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshots s WHERE s.version = x.version)) AS distinct_rows,
         count(DISTINCT (warehouse_id, product_id)) AS distinct_keys,
         (SELECT count(*) FROM (SELECT warehouse_id, product_id FROM (SELECT DISTINCT * FROM stock_snapshots s
                                WHERE s.version = x.version) GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys
  FROM stock_snapshots x GROUP BY version
)
SELECT table_name, version::INTEGER AS version, "rows", distinct_rows, distinct_keys, conflicting_keys FROM c
UNION ALL
SELECT table_name, version::INTEGER, "rows", distinct_rows, distinct_keys, conflicting_keys FROM s
