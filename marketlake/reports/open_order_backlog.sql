WITH
spans AS (
    SELECT
        nullif(upper(trim(customer_state, ' ')), '') AS state,
        order_purchase_timestamp::DATE AS opens,
        if(order_delivered_customer_date::DATE < opens, opens, order_delivered_customer_date::DATE) AS closes
    FROM {{standing_orders}} LEFT JOIN customers USING (customer_id)
),
days AS (SELECT state, opens AS day FROM spans UNION SELECT state, closes FROM spans WHERE closes IS NOT NULL)
SELECT
    days.state AS customer_state,
    day AS calendar_day,
    count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (closes IS NULL OR closes > day) AS backlog
FROM days JOIN spans ON spans.state IS NOT DISTINCT FROM days.state AND opens <= day
GROUP BY ALL
