WITH
published AS (
    SELECT seller_id, count(*) AS published_rows, coalesce(sum(seller_sold_amount), 0) AS published_amount
    FROM {{sellers_performance}} GROUP BY ALL
)
SELECT
    published.*,
    coalesce(seller_sold_amount, 0) AS true_amount,
    published_amount - true_amount AS overstated_by,
    published_amount::DOUBLE / nullif(true_amount, 0) AS inflation
FROM published JOIN {{sellers_performance_exact}} USING (seller_id)
