WITH steps(order_id, order_status, rule_name, earlier, later) AS (
    SELECT order_id, order_status, 'approval_before_purchase', order_purchase_timestamp, order_approved_at
    FROM order_headers
    UNION ALL
    SELECT order_id, order_status, 'carrier_before_approval', order_approved_at, order_delivered_carrier_date
    FROM order_headers
    UNION ALL
    SELECT order_id, order_status, 'delivery_before_carrier',
        order_delivered_carrier_date, order_delivered_customer_date
    FROM order_headers
)
SELECT order_id, rule_name, order_status, (epoch_us(earlier) - epoch_us(later)) / 1e6 AS gap_seconds
FROM steps WHERE later < earlier
UNION ALL
SELECT order_id, 'no_purchase_time', order_status, NULL FROM order_headers WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, 'delivered_without_date', order_status, NULL FROM order_headers
WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'canceled_but_delivered', order_status, NULL FROM order_headers
WHERE order_status ILIKE '%cancel%' AND order_delivered_customer_date IS NOT NULL
