SELECT
    order_id,
    order_status,
    CASE
        WHEN payment_count IS NULL THEN 'no_payment'
        WHEN item_count IS NULL THEN 'no_items'
        WHEN amount_paid < amount_due THEN 'underpaid'
        WHEN amount_paid > amount_due THEN 'overpaid'
    END AS finding,
    amount_due,
    amount_paid,
    amount_paid - amount_due AS difference
FROM {{order_balances}} LEFT JOIN order_headers USING (order_id)
WHERE finding IS NOT NULL
