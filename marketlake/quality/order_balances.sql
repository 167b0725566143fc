WITH
due AS (
    SELECT order_id, count(*) AS item_count, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
),
paid AS (
    SELECT order_id, count(*) AS payment_count, sum(payment_value) AS amount
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
)
SELECT
    order_id,
    item_count,
    payment_count,
    coalesce(due.amount, 0) AS amount_due,
    coalesce(paid.amount, 0) AS amount_paid
FROM due FULL JOIN paid USING (order_id)
