WITH
orders AS (SELECT order_id, order_purchase_timestamp::DATE AS purchase_day FROM order_headers),
calendar AS (
    SELECT unnest(generate_series(min(purchase_day), max(purchase_day), INTERVAL 1 DAY))::DATE AS purchase_day
    FROM orders
),
days AS (
    SELECT purchase_day, count(order_id) AS order_count
    FROM calendar LEFT JOIN orders USING (purchase_day)
    GROUP BY purchase_day
),
compared AS (
    SELECT today.purchase_day, today.order_count, median(earlier.order_count) AS usual_count
    FROM days today JOIN days earlier ON today.purchase_day - earlier.purchase_day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, if(order_count > usual_count, 'surge', 'drop') AS finding
FROM compared
WHERE abs(order_count - usual_count) > 4 * sqrt(usual_count + 1)
    AND (2 * order_count > 3 * usual_count OR 3 * order_count < 2 * usual_count)
