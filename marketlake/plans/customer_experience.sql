-- Within each order, every item is paired with every review.
WITH pairs AS (
    SELECT customer_id, order_id, order_approved_at, price, review_id, review_score
    FROM order_headers LEFT JOIN order_items USING (order_id) LEFT JOIN order_reviews USING (order_id)
)
SELECT
    customer_id,
    count(DISTINCT review_id) AS qty_reviews,
    avg(review_score) AS avg_review_score,
    max(order_approved_at) AS last_order_date,
    count(DISTINCT order_id) AS qty_orders,
    sum(price) AS ltv
FROM customers LEFT JOIN pairs USING (customer_id)
GROUP BY ALL
