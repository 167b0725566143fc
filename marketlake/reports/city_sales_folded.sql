SELECT
    nullif(trim(lower(strip_accents(customer_state)), ' '), '') AS state,
    nullif(trim(lower(strip_accents(customer_city)), ' '), '') AS city,
    count(DISTINCT customer_city) AS spellings,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0) AS revenue
FROM {{sales}} LEFT JOIN customers USING (customer_id)
GROUP BY ALL
