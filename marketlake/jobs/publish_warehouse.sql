WITH filled(table_name, row_count, cells) AS (
    SELECT 'order_items_detailed', (SELECT count(*) FROM {{order_items_detailed}}), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM {{order_items_detailed}})
    UNION ALL
    SELECT 'sellers_performance', (SELECT count(*) FROM {{sellers_performance}}), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM {{sellers_performance}})
    UNION ALL
    SELECT 'customer_experience', (SELECT count(*) FROM {{customer_experience}}), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM {{customer_experience}})
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM customers), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM customers)
    UNION ALL
    SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM order_reviews)
)
SELECT
    table_name,
    'published' AS status,
    row_count,
    len(cells) AS column_count,
    CAST(row_count * len(cells) - list_sum(cells) AS BIGINT) AS null_cells
FROM filled
