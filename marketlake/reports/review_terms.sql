WITH
messages AS (
    SELECT review_score, review_comment_message, count(*) OVER (PARTITION BY review_score) AS message_count
    FROM (SELECT DISTINCT * FROM order_reviews)
    WHERE review_score BETWEEN 1 AND 5 AND review_comment_message <> ''
),
terms AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL{4,}'))) AS term
    FROM messages
)
SELECT
    review_score,
    row_number() OVER (PARTITION BY review_score ORDER BY count(*) DESC, term) AS place,
    term,
    count(*) AS review_count,
    count(*) / message_count AS review_share
FROM terms
GROUP BY review_score, term, message_count
QUALIFY place <= 30
