WITH
selling AS (
    SELECT DISTINCT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM {{sales}}
    WHERE seller_id IS NOT NULL
),
this_month AS (SELECT *, purchase_month = min(purchase_month) OVER (PARTITION BY seller_id) AS is_first FROM selling),
last_month AS (SELECT seller_id, (purchase_month + INTERVAL 1 MONTH)::DATE AS purchase_month, true AS sold FROM selling)
SELECT
    purchase_month,
    count(is_first) AS active,
    count(*) FILTER (is_first) AS new,
    count(*) FILTER (NOT is_first AND sold) AS retained,
    count(*) FILTER (NOT is_first AND sold IS NULL) AS returned,
    count(*) FILTER (is_first IS NULL) AS lapsed
FROM this_month FULL JOIN last_month USING (seller_id, purchase_month)
WHERE purchase_month <= (SELECT max(purchase_month) FROM selling)
GROUP BY purchase_month
