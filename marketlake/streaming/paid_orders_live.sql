SELECT *, amount_paid >= amount_due AS paid_in_full
FROM {{order_balances}}
WHERE item_count > 0 AND payment_count > 0
