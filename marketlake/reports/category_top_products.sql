WITH earned AS (
    SELECT product_category_name, product_id, count(*) AS item_count, coalesce(sum(price), 0) AS revenue
    FROM {{sales}} JOIN products USING (product_id)
    WHERE product_category_name <> '' GROUP BY ALL
)
SELECT
    product_category_name,
    row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id) AS place,
    product_id, item_count, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY product_category_name), 0) AS revenue_share
FROM earned
QUALIFY place <= 5
