WITH keys(table_name, order_id, line_key, copies, versions) AS (
    SELECT 'order_items', order_id, order_item_id::VARCHAR, count(*), count(DISTINCT t) FROM order_items t GROUP BY ALL
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential::VARCHAR, count(*), count(DISTINCT t)
    FROM order_payments t GROUP BY ALL
    UNION ALL
    SELECT 'order_reviews', order_id, review_id, count(*), count(DISTINCT t) FROM order_reviews t GROUP BY ALL
)
SELECT *, versions > 1 AS conflicting FROM keys WHERE copies > 1
