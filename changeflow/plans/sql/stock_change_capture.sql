WITH o AS (SELECT DISTINCT warehouse_id, product_id, quantity FROM stock_snapshots WHERE version = 1),
n AS (SELECT DISTINCT warehouse_id, product_id, quantity FROM stock_snapshots WHERE version = 2),
t AS (SELECT max(epoch_ms(taken_at::TIMESTAMP)) AS ts_ms FROM stock_snapshots WHERE version = 2),
j AS (
  SELECT coalesce(o.warehouse_id, n.warehouse_id) AS warehouse_id, coalesce(o.product_id, n.product_id) AS product_id,
         CASE WHEN o.product_id IS NULL THEN 'c' WHEN n.product_id IS NULL THEN 'd'
              WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'u' END AS op,
         o.quantity AS before_quantity, n.quantity AS after_quantity
  FROM o FULL OUTER JOIN n ON o.warehouse_id = n.warehouse_id AND o.product_id = n.product_id
)
SELECT j.*, t.ts_ms FROM j, t WHERE op IS NOT NULL
