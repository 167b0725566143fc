WITH
dues AS (
    SELECT order_id, seller_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS seller_due
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
),
weighted AS (
    SELECT
        dues.*,
        amount_paid AS order_paid,
        CAST(amount_paid * 100 AS HUGEINT) AS paid_cents,
        if(max(seller_due) OVER (PARTITION BY order_id) > 0, CAST(greatest(seller_due, 0) * 100 AS HUGEINT), 1)
            AS weight
    FROM dues JOIN {{order_balances}} USING (order_id)
    WHERE payment_count > 0
),
rounded AS (
    SELECT
        *,
        sum(weight) OVER (PARTITION BY order_id) AS weights,
        ((paid_cents * weight) % weights + weights) % weights AS lost,
        (paid_cents * weight - lost) // weights AS cents
    FROM weighted
)
SELECT
    order_id, seller_id, seller_due, order_paid,
    CAST(cents + CAST(
        row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id NULLS LAST)
            <= paid_cents - sum(cents) OVER (PARTITION BY order_id) AS INT
    ) AS DECIMAL(20, 0)) * 0.01 AS allocated
FROM rounded
