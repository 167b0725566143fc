WITH
items AS (SELECT DISTINCT * FROM order_items),
seller_orders AS (SELECT DISTINCT seller_id, order_id, order_status FROM items JOIN order_headers USING (order_id)),
by_order AS (
    SELECT
        seller_id,
        count(*) AS orders,
        count(*) FILTER (lower(order_status) = 'delivered') AS delivered,
        count(*) FILTER (order_status ILIKE '%cancel%') AS canceled
    FROM seller_orders GROUP BY ALL
),
by_item AS (
    SELECT
        seller_id,
        count(DISTINCT product_id) AS products,
        avg(price) AS mean_price,
        sum(price) FILTER (order_status NOT ILIKE '%cancel%') AS sold
    FROM items LEFT JOIN order_headers USING (order_id) GROUP BY ALL
),
by_review AS (
    SELECT seller_id, count(DISTINCT review_id) AS reviews, avg(review_score) AS mean_score
    FROM seller_orders JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id) GROUP BY ALL
),
top_category AS (
    SELECT seller_id, product_category_name
    FROM items JOIN products USING (product_id)
    WHERE product_category_name <> ''
    GROUP BY seller_id, product_category_name
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, product_category_name) = 1
)
SELECT
    seller_id, seller_state, seller_city,
    coalesce(orders, 0) AS qty_orders,
    coalesce(delivered, 0) AS delivered_orders,
    coalesce(canceled, 0) AS canceled_orders,
    coalesce(products, 0) AS qty_distinct_items_sold,
    mean_price AS avg_item_sold_price,
    coalesce(reviews, 0) AS qty_reviews,
    mean_score AS avg_review_score,
    product_category_name AS most_sold_category,
    sold AS seller_sold_amount
FROM sellers
LEFT JOIN by_order USING (seller_id)
LEFT JOIN by_item USING (seller_id)
LEFT JOIN by_review USING (seller_id)
LEFT JOIN top_category USING (seller_id)
