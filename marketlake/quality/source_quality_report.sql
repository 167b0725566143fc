WITH
verdicts(table_name, check_name, column_name, holds) AS (
    SELECT 'order_headers', 'customer_is_named', 'customer_id', list(customer_id <> '') FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'status_is_known', 'order_status', list(lower(order_status) IN (
        'created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered', 'unavailable', 'canceled'
    )) FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'purchase_has_time', 'order_purchase_timestamp', list(order_purchase_timestamp IS NOT NULL)
    FROM order_headers
    UNION ALL
    SELECT 'order_items', 'product_is_named', 'product_id', list(product_id <> '') FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_is_named', 'seller_id', list(seller_id <> '') FROM order_items
    UNION ALL
    SELECT 'order_items', 'price_is_positive', 'price', list(price > 0) FROM order_items
    UNION ALL
    SELECT 'order_items', 'freight_is_not_negative', 'freight_value', list(freight_value >= 0) FROM order_items
    UNION ALL
    SELECT 'order_payments', 'value_is_not_negative', 'payment_value', list(payment_value >= 0) FROM order_payments
    UNION ALL
    SELECT 'order_payments', 'has_an_installment', 'payment_installments', list(payment_installments >= 1)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'score_is_on_the_scale', 'review_score', list(review_score BETWEEN 1 AND 5)
    FROM order_reviews
    UNION ALL
    SELECT 'customers', 'zip_has_five_digits', 'customer_zip_code_prefix',
        list(regexp_full_match(customer_zip_code_prefix, '[0-9]{5}'))
    FROM customers
    UNION ALL
    SELECT 'customers', 'state_has_two_capitals', 'customer_state',
        list(regexp_full_match(customer_state, '[A-Z]{2}'))
    FROM customers
    UNION ALL
    SELECT 'sellers', 'zip_has_five_digits', 'seller_zip_code_prefix',
        list(regexp_full_match(seller_zip_code_prefix, '[0-9]{5}'))
    FROM sellers
    UNION ALL
    SELECT 'sellers', 'state_has_two_capitals', 'seller_state',
        list(regexp_full_match(seller_state, '[A-Z]{2}'))
    FROM sellers
    UNION ALL
    SELECT 'products', 'category_is_named', 'product_category_name', list(product_category_name <> '') FROM products
),
results AS (
    SELECT
        table_name,
        check_name,
        column_name,
        len([verdict FOR verdict IN holds IF verdict]) / len(holds) AS observed,
        coalesce(observed >= if(table_name = 'products', 0.95, 0.99), false) AS passed,
        coalesce(len(holds), 0) AS rows_checked
    FROM verdicts
)
SELECT *, bool_and(passed) OVER (PARTITION BY table_name) AS all_passed
FROM results
