WITH
rows(table_name, cells) AS (
    SELECT 'order_headers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
    UNION ALL
    SELECT 'order_items', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNION ALL
    SELECT 'order_payments', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
    UNION ALL
    SELECT 'order_reviews', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
    UNION ALL
    SELECT 'customers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNION ALL
    SELECT 'sellers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
    UNION ALL
    SELECT 'products', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
),
columns AS (
    SELECT
        if(table_name = 'orders', 'order_headers', table_name) AS table_name,
        unnest(names) AS column_name,
        generate_subscripts(names, 1) AS ordinal,
        unnest(kinds) AS kind
    FROM {{landed_columns}}
)
SELECT
    table_name,
    column_name,
    ordinal,
    CASE kind WHEN 'text' THEN 'string' WHEN 'money' THEN 'decimal(12,2)' WHEN 'time' THEN 'timestamp_ntz' ELSE kind END
        AS data_type,
    count(cells) AS row_count,
    count(cells[ordinal]) AS non_null_count,
    count(*) FILTER (trim(cells[ordinal], ' ') = '') AS blank_count
FROM columns LEFT JOIN rows USING (table_name)
GROUP BY table_name, column_name, ordinal, kind
