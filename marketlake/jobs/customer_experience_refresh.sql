WITH
touched AS (
    SELECT customer_id FROM main.order_headers WHERE order_id IN (SELECT order_id FROM order_updates)
    UNION
    SELECT customer_id FROM order_updates
),
order_headers AS {{updated_orders}}
SELECT *, EXISTS (SELECT 1 FROM touched WHERE touched.customer_id = accounts.customer_id) AS refreshed
FROM {{customer_experience}} accounts
