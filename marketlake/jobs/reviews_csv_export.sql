SELECT * REPLACE (
    coalesce(review_comment_title, '') AS review_comment_title,
    coalesce(review_comment_message, '') AS review_comment_message
)
FROM order_reviews
