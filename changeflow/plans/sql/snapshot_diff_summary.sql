WITH c AS (SELECT DISTINCT version, id, first_name, last_name, email, phone FROM customer_snapshots),
s AS (SELECT DISTINCT version, warehouse_id, product_id, quantity FROM stock_snapshots),
cd AS (
  SELECT coalesce(o.version, n.version - 1) AS v0,
         CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
              WHEN o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
                OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone THEN 'u' ELSE 'same' END AS op
  FROM (SELECT * FROM c WHERE version IN (1, 2)) o
  FULL OUTER JOIN (SELECT * FROM c WHERE version IN (2, 3)) n ON o.id = n.id AND n.version = o.version + 1
), sd AS (
  SELECT coalesce(o.version, n.version - 1) AS v0,
         CASE WHEN o.product_id IS NULL THEN 'c' WHEN n.product_id IS NULL THEN 'd'
              WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'u' ELSE 'same' END AS op
  FROM (SELECT * FROM s WHERE version IN (1, 2)) o
  FULL OUTER JOIN (SELECT * FROM s WHERE version IN (2, 3)) n
    ON o.warehouse_id = n.warehouse_id AND o.product_id = n.product_id AND n.version = o.version + 1
), all_diffs AS (SELECT 'customers' AS table_name, * FROM cd UNION ALL SELECT 'stock', * FROM sd)
SELECT table_name, v0::INTEGER AS from_version, (v0 + 1)::INTEGER AS to_version,
       count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes, count(*) FILTER (WHERE op = 'same') AS unchanged
FROM all_diffs GROUP BY ALL
