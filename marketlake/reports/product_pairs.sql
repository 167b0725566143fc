WITH bought AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM order_items GROUP BY ALL)
SELECT
    product AS product_a,
    partner AS product_b,
    shared AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    shared / a.orders AS confidence_a_to_b,
    shared / b.orders AS confidence_b_to_a,
    shared * (SELECT count(DISTINCT order_id) FROM order_items WHERE product_id IS NOT NULL)
        / (a.orders * b.orders) AS lift
FROM {{copurchases}}
JOIN bought a ON a.product_id = product
JOIN bought b ON b.product_id = partner
WHERE product < partner AND shared >= 3
