-- Each distinct review with a valid score and an answer time, once for each seller in its order.
SELECT seller_id, review_score, review_answer_timestamp AS answered
FROM (SELECT DISTINCT * FROM order_reviews)
JOIN (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND review_answer_timestamp IS NOT NULL
