WITH reviews AS (
    SELECT *, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM (SELECT DISTINCT * FROM order_reviews) JOIN order_headers USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT
    CASE
        WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
        WHEN delay IS NULL THEN 'no_estimate'
        WHEN delay >= 8 THEN 'late_8_plus'
        WHEN delay >= 4 THEN 'late_4_7'
        WHEN delay >= 1 THEN 'late_1_3'
        ELSE 'on_time'
    END AS delay_band,
    count(*) AS review_count,
    count(DISTINCT order_id) AS order_count,
    avg(review_score) AS mean_score,
    count(*) FILTER (review_score IN (1, 2)) / count(*) AS low_share,
    count(*) FILTER (review_comment_message <> '') / count(*) AS comment_share
FROM reviews
GROUP BY ALL
