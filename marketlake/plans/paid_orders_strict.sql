WITH parts AS (
    SELECT
        order_id,
        seller_id,
        count(product_id) AS products_on_order,
        count(DISTINCT product_id) AS distinct_products_on_order,
        sum(price) AS itens_price,
        sum(freight_value) AS order_freight_value
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY ALL
)
SELECT
    header.* EXCLUDE (customer_id, order_status),
    parts.seller_id,
    seller.* EXCLUDE (seller_id),
    buyer.* EXCLUDE (customer_id),
    parts.* EXCLUDE (order_id, seller_id),
    payment_installments, payment_sequential, payment_type, payment_value
FROM parts
JOIN (SELECT DISTINCT * FROM order_payments) payment ON payment.order_id = parts.order_id
JOIN order_headers header ON header.order_id = parts.order_id
LEFT JOIN sellers seller ON seller.seller_id = parts.seller_id
LEFT JOIN customers buyer ON buyer.customer_id = header.customer_id
WHERE order_status NOT ILIKE '%cancel%'
