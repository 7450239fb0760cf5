WITH v AS (SELECT DISTINCT id, first_name, last_name, email, phone, taken_at FROM customer_snapshots WHERE version = 1),
t AS (SELECT max(epoch_ms(taken_at::TIMESTAMP)) AS ts_ms FROM customer_snapshots WHERE version = 1)
SELECT id, 'r' AS op, first_name AS after_first_name, last_name AS after_last_name, email AS after_email,
       phone AS after_phone, t.ts_ms
FROM v, t
