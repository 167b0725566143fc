SELECT
    cells[1] AS order_id,
    TRY_CAST(cells[2] AS INT) AS payment_sequential,
    cells[3] AS payment_type,
    TRY_CAST(cells[4] AS INT) AS payment_installments,
    TRY_CAST(cells[5] AS DECIMAL(12, 2)) AS payment_value
FROM {{parsed_records}}
WHERE table_name = 'order_payments' AND reason IS NULL
