WITH RECURSIVE
links AS {{copurchases}},
nodes AS (
    SELECT product, count(*) AS neighbours, sum(shared)::BIGINT AS link_weight, count(*) OVER () AS n
    FROM links GROUP BY product
),
scores(iteration, product, score) AS (
    SELECT 0, product, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, partner, 0.15 / n + 0.85 * sum(score * shared / link_weight)
    FROM scores JOIN links USING (product) JOIN nodes USING (product)
    WHERE iteration < 20
    GROUP BY iteration, partner, n
)
SELECT product AS product_id, neighbours, link_weight, score
FROM scores JOIN nodes USING (product)
WHERE iteration = 20
