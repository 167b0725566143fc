WITH parts AS (
    SELECT
        order_id AS item_order,
        seller_id AS item_seller,
        count(product_id) AS products_on_order,
        count(DISTINCT product_id) AS distinct_products_on_order,
        sum(price) AS itens_price,
        sum(freight_value) AS order_freight_value
    FROM order_items
    GROUP BY ALL
)
SELECT
    header.* EXCLUDE (customer_id, order_status),
    seller.*,
    buyer.* EXCLUDE (customer_id),
    parts.* EXCLUDE (item_order, item_seller),
    payment_installments, payment_sequential, payment_type, payment_value
FROM parts
JOIN order_payments payment ON payment.order_id = item_order
LEFT JOIN sellers seller ON seller.seller_id = item_seller
LEFT JOIN order_headers header ON header.order_id = item_order
LEFT JOIN customers buyer ON buyer.customer_id = header.customer_id
