WITH
links(child_table, key_column, parent_table) AS (VALUES
    ('order_items', 'order_id', 'order_headers'),
    ('order_items', 'product_id', 'products'),
    ('order_items', 'seller_id', 'sellers'),
    ('order_payments', 'order_id', 'order_headers'),
    ('order_reviews', 'order_id', 'order_headers'),
    ('order_headers', 'customer_id', 'customers')
),
children(child_table, key_column, key) AS (
    SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    UNION ALL SELECT 'order_headers', 'customer_id', customer_id FROM order_headers
),
parents(parent_table, key) AS (
    SELECT 'order_headers', order_id FROM order_headers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'sellers', seller_id FROM sellers
    UNION ALL SELECT 'customers', customer_id FROM customers
),
referring AS (SELECT * FROM links JOIN children USING (child_table, key_column)),
orphans AS (SELECT * FROM referring ANTI JOIN parents USING (parent_table, key) WHERE key IS NOT NULL),
childless AS (
    SELECT * FROM (SELECT * FROM links JOIN parents USING (parent_table))
    ANTI JOIN children USING (child_table, key_column, key)
)
SELECT
    links.*,
    coalesce(child_rows, 0) AS child_rows,
    coalesce(null_keys, 0) AS null_keys,
    coalesce(orphan_rows, 0) AS orphan_rows,
    coalesce(orphan_keys, 0) AS orphan_keys,
    coalesce(childless_parents, 0) AS childless_parents
FROM links
LEFT JOIN (
    SELECT child_table, key_column, count(*) AS child_rows, count(*) - count(key) AS null_keys
    FROM referring GROUP BY ALL
) USING (child_table, key_column)
LEFT JOIN (
    SELECT child_table, key_column, count(*) AS orphan_rows, count(DISTINCT key) AS orphan_keys
    FROM orphans GROUP BY ALL
) USING (child_table, key_column)
LEFT JOIN (
    SELECT child_table, key_column, count(*) AS childless_parents FROM childless GROUP BY ALL
) USING (child_table, key_column)
