WITH
owned AS (SELECT * FROM order_headers JOIN customers USING (customer_id)),
people AS (
    SELECT customer_unique_id, count(*) AS qty_accounts FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY ALL
),
by_order AS (SELECT customer_unique_id, count(*) AS orders, max(order_approved_at) AS latest FROM owned GROUP BY ALL),
by_item AS (
    SELECT customer_unique_id, sum(price) AS ltv
    FROM owned JOIN (SELECT DISTINCT * FROM order_items) USING (order_id) GROUP BY ALL
),
by_review AS (
    SELECT customer_unique_id, count(DISTINCT review_id) AS reviews, avg(review_score) AS avg_review_score
    FROM owned JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id) GROUP BY ALL
)
SELECT
    customer_unique_id, qty_accounts, coalesce(reviews, 0) AS qty_reviews, avg_review_score,
    latest AS last_order_date, coalesce(orders, 0) AS qty_orders, ltv
FROM people
LEFT JOIN by_order USING (customer_unique_id)
LEFT JOIN by_item USING (customer_unique_id)
LEFT JOIN by_review USING (customer_unique_id)
