WITH
orders AS (
    SELECT
        customer_unique_id,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {{standing_orders}} JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM orders GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT customer_unique_id) AS active_people,
    cohort_size,
    active_people / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
