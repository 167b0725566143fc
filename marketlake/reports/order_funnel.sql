WITH hours AS (
    SELECT
        *,
        (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3.6e9 AS approving,
        (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3.6e9 AS shipping,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3.6e9 AS delivering
    FROM order_headers
)
SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(*) AS placed,
    count(order_approved_at) AS approved,
    count(order_delivered_carrier_date) AS shipped,
    count(order_delivered_customer_date) AS delivered,
    count(*) FILTER (order_status ILIKE '%cancel%') AS canceled,
    avg(approving) FILTER (approving >= 0) AS hours_to_approve,
    avg(shipping) FILTER (shipping >= 0) AS hours_to_ship,
    avg(delivering) FILTER (delivering >= 0) AS hours_to_deliver
FROM hours
GROUP BY ALL
