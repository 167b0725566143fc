SELECT
    order_id, update_id, exported_at, order_status, customer_id, order_delivered_customer_date,
    update_count, first_exported_at
FROM {{latest_updates}}
JOIN (
    SELECT order_id, count(DISTINCT update_id) AS update_count, min(exported_at) AS first_exported_at
    FROM order_updates GROUP BY ALL
) USING (order_id)
