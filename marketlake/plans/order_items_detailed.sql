SELECT
    item.order_id, order_item_id, order_status, order_approved_at, shipping_limit_date,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    item.product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
    product_height_cm, product_width_cm, product_length_cm, product_weight_g,
    seller.*, buyer.*, price, freight_value
FROM order_items item
LEFT JOIN order_headers header ON header.order_id = item.order_id
LEFT JOIN customers buyer ON buyer.customer_id = header.customer_id
LEFT JOIN sellers seller ON seller.seller_id = item.seller_id
LEFT JOIN {{clean_products}} product ON product.product_id = item.product_id
