-- Every item is paired with each review of its order and each category of its seller.
WITH pairs AS (
    SELECT
        item.seller_id, header.order_id, lower(order_status) AS status, product_id, price, review_id, review_score,
        if(category_rank = 1, product_category_name, NULL) AS most_sold_category
    FROM order_items item
    JOIN {{seller_category_rank}} ranking ON ranking.seller_id = item.seller_id
    LEFT JOIN order_headers header ON header.order_id = item.order_id
    LEFT JOIN order_reviews review ON review.order_id = header.order_id
)
SELECT
    seller_id, seller_state, seller_city,
    count(DISTINCT order_id) AS qty_orders,
    count(DISTINCT order_id) FILTER (status = 'delivered') AS delivered_orders,
    count(DISTINCT order_id) FILTER (contains(status, 'cancel')) AS canceled_orders,
    count(DISTINCT product_id) AS qty_distinct_items_sold,
    avg(price) AS avg_item_sold_price,
    count(DISTINCT review_id) AS qty_reviews,
    avg(review_score) AS avg_review_score,
    most_sold_category,
    sum(price) FILTER (NOT contains(status, 'cancel')) AS seller_sold_amount
FROM sellers LEFT JOIN pairs USING (seller_id)
GROUP BY ALL
