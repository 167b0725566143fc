WITH deliveries AS (
    SELECT
        nullif(upper(trim(customer_state, ' ')), '') AS state,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM order_headers LEFT JOIN customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT
    state AS customer_state,
    count(*) AS delivered_orders,
    count(*) FILTER (late) AS late_orders,
    late_orders / delivered_orders AS late_share,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM deliveries
GROUP BY state
