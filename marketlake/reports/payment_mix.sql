WITH mix AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type,
        count(*) AS payment_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(payment_value), 0) AS amount,
        avg(payment_installments) FILTER (payment_installments >= 1) AS avg_installments
    FROM (SELECT DISTINCT * FROM order_payments) JOIN order_headers USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (avg_installments),
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY purchase_month), 0) AS amount_share,
    avg_installments
FROM mix
