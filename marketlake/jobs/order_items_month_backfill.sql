WITH
batch AS (SELECT * FROM {{latest_updates}} WHERE exported_at >= TIMESTAMP '2024-01-01 00:00:00'),
items AS (
    SELECT
        price,
        batch.order_id IS NOT NULL AS in_batch,
        coalesce(strftime(header.order_purchase_timestamp, '%Y-%m'), 'unknown') AS month_before,
        if(in_batch, coalesce(strftime(batch.order_purchase_timestamp, '%Y-%m'), 'unknown'), month_before)
            AS month_after,
        if(in_batch, batch.order_status, header.order_status) AS status
    FROM order_items item
    LEFT JOIN order_headers header ON header.order_id = item.order_id
    LEFT JOIN batch ON batch.order_id = item.order_id
)
SELECT
    month_after AS purchase_month,
    count(*) AS row_count,
    count(*) FILTER (lower(status) = 'delivered') AS delivered_rows,
    coalesce(sum(price), 0) AS amount,
    month_after IN (SELECT unnest([month_before, month_after]) FROM items WHERE in_batch) AS rewritten
FROM items
GROUP BY month_after
