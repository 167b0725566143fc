WITH months AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        count(DISTINCT order_id) AS order_count,
        count(*) AS item_count,
        count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(price), 0) AS revenue,
        coalesce(sum(freight_value), 0) AS freight
    FROM {{sales}} GROUP BY ALL
)
SELECT
    this.*,
    this.revenue::DOUBLE / this.order_count AS avg_order_value,
    this.revenue::DOUBLE / nullif(prior.revenue, 0) AS growth_factor,
    sum(this.revenue) OVER (ORDER BY this.purchase_month) AS running_revenue
FROM months this LEFT JOIN months prior ON prior.purchase_month + INTERVAL 1 MONTH = this.purchase_month
