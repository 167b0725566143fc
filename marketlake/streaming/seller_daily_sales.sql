SELECT
    seller_id,
    order_purchase_timestamp::DATE AS purchase_day,
    count(*) AS item_count,
    coalesce(sum(price), 0) AS revenue,
    coalesce(sum(freight_value), 0) AS freight
FROM {{sales}}
WHERE seller_id IS NOT NULL
GROUP BY ALL
