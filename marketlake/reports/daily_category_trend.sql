WITH days AS (
    SELECT
        nullif(product_category_name, '') AS category,
        order_purchase_timestamp::DATE AS purchase_day,
        count(*) AS item_count,
        coalesce(sum(price), 0) AS revenue
    FROM {{sales}} LEFT JOIN products USING (product_id) GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY category ORDER BY purchase_day RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY category ORDER BY purchase_day RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28d,
    (revenue_7d::DOUBLE / 7) / (nullif(revenue_28d, 0)::DOUBLE / 28) AS trend
FROM days
