WITH ranked AS (
    SELECT
        seller_id,
        sum(price) AS revenue,
        row_number() OVER best_first AS place,
        sum(sum(price)) OVER best_first AS so_far,
        sum(sum(price)) OVER () AS overall
    FROM {{sales}}
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
    HAVING sum(price) > 0
    WINDOW best_first AS (ORDER BY sum(price) DESC, seller_id)
)
SELECT
    seller_id, place, revenue,
    so_far::DOUBLE / overall AS cumulative_share,
    CASE WHEN so_far - revenue < 0.8 * overall THEN 'A' WHEN so_far - revenue < 0.95 * overall THEN 'B' ELSE 'C' END
        AS revenue_class
FROM ranked
