WITH windowed AS (
    SELECT *, date_trunc('week', answered)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM {{seller_reviews}}
)
SELECT
    seller_id,
    window_start,
    count(*) AS review_count,
    count(*) FILTER (review_score <= 2) AS low_count,
    avg(review_score) AS mean_score
FROM windowed
GROUP BY ALL
HAVING review_count >= 3 AND low_count >= review_count / 2
