SELECT
    cells[1] AS review_id,
    cells[2] AS order_id,
    TRY_CAST(cells[3] AS INT) AS review_score,
    cells[4] AS review_comment_title,
    cells[5] AS review_comment_message,
    TRY_CAST(cells[6] AS TIMESTAMP) AS review_creation_date,
    TRY_CAST(cells[7] AS TIMESTAMP) AS review_answer_timestamp
FROM {{parsed_records}}
WHERE table_name = 'order_reviews' AND reason IS NULL
