SELECT
    order_id,
    customer_unique_id,
    row_number() OVER history AS order_no,
    lag(order_id) OVER history AS previous_order_id,
    order_purchase_timestamp::DATE - lag(order_purchase_timestamp::DATE) OVER history AS gap_days,
    order_purchase_timestamp::DATE - first_value(order_purchase_timestamp::DATE) OVER history AS days_since_first,
    lead(order_id) OVER history IS NULL AS is_latest
FROM {{standing_orders}} JOIN customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
