WITH
order_headers AS {{landed_orders}},
order_items AS {{landed_order_items}},
order_payments AS {{landed_order_payments}},
order_reviews AS {{landed_order_reviews}},
customers AS {{landed_customers}},
sellers AS {{landed_sellers}},
products AS {{landed_products}},
loaded(table_name, row_count, amount) AS (
    SELECT 'order_items', count(*), sum(price) FROM order_items
    UNION ALL SELECT 'order_payments', count(*), sum(payment_value) FROM order_payments
    UNION ALL SELECT 'orders', count(*), NULL FROM order_headers
    UNION ALL SELECT 'order_reviews', count(*), NULL FROM order_reviews
    UNION ALL SELECT 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 'sellers', count(*), NULL FROM sellers
    UNION ALL SELECT 'products', count(*), NULL FROM products
),
built(table_name, row_count, amount) AS (
    SELECT 'paid_orders', count(*), sum(payment_value) FROM {{paid_orders}}
    UNION ALL SELECT 'sellers_performance', count(*), sum(seller_sold_amount) FROM {{sellers_performance}}
    UNION ALL SELECT 'customer_experience', count(*), sum(ltv) FROM {{customer_experience}}
    UNION ALL SELECT 'order_items_detailed', count(*), sum(price) FROM {{order_items_detailed}}
),
lake AS (
    SELECT * FROM loaded WHERE EXISTS (SELECT 1 FROM csv_records WHERE file_name ILIKE '%.csv')
    UNION ALL
    SELECT * FROM built WHERE EXISTS (SELECT 1 FROM sellers)
)
SELECT 'lake' AS layer, * FROM lake
UNION ALL
SELECT 'warehouse', * FROM lake
WHERE table_name IN ('order_items_detailed', 'sellers_performance', 'customers', 'customer_experience', 'order_reviews')
    AND (SELECT bool_and(passed) FROM {{validate_sellers_performance}})
