WITH
shipments AS (
    SELECT
        seller_id, order_id,
        min(shipping_limit_date) AS deadline,
        (epoch_us(order_delivered_carrier_date) - epoch_us(deadline)) / 3.6e9 AS hours
    FROM order_items JOIN order_headers USING (order_id)
    WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
    GROUP BY seller_id, order_id, order_delivered_carrier_date
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY deadline, order_id) AS n FROM shipments),
runs AS (
    SELECT *, n - max(if(hours > 0, 0, n)) OVER (PARTITION BY seller_id ORDER BY n) AS late_in_a_row FROM numbered
)
SELECT
    seller_id,
    count(*) AS shipments,
    count(*) FILTER (hours > 0) AS late_shipments,
    late_shipments / count(*) AS late_share,
    avg(hours) FILTER (hours > 0) AS mean_hours_late,
    max(hours) FILTER (hours > 0) AS max_hours_late,
    max(late_in_a_row) AS longest_late_run
FROM runs
GROUP BY seller_id
