WITH purchases AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS bought
    FROM order_items JOIN order_headers USING (order_id)
    WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT
    order_id,
    purchases.seller_id,
    count(review_score) AS recent_reviews,
    avg(review_score) AS recent_score,
    max(answered) AS last_review_at
FROM purchases
LEFT JOIN {{seller_reviews}} review
    ON review.seller_id = purchases.seller_id AND answered < bought AND answered >= bought - INTERVAL 90 DAY
GROUP BY ALL
