SELECT
    customer_unique_id,
    CAST(max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE) AS INT) AS recency_days,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0) AS spend
FROM {{sales}} JOIN customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
