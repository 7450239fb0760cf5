WITH o AS (SELECT DISTINCT id, first_name, last_name, email, phone FROM customer_snapshots WHERE version = 1),
n AS (SELECT DISTINCT id, first_name, last_name, email, phone FROM customer_snapshots WHERE version = 2),
t AS (SELECT max(epoch_ms(taken_at::TIMESTAMP)) AS ts_ms FROM customer_snapshots WHERE version = 2),
j AS (
  SELECT coalesce(o.id, n.id) AS id,
         CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
              WHEN o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
                OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone THEN 'u' END AS op,
         o.first_name AS before_first_name, o.last_name AS before_last_name, o.email AS before_email,
         o.phone AS before_phone, n.first_name AS after_first_name, n.last_name AS after_last_name,
         n.email AS after_email, n.phone AS after_phone
  FROM o FULL OUTER JOIN n ON o.id = n.id
)
SELECT j.*, t.ts_ms FROM j, t WHERE op IS NOT NULL
