SELECT
    cells[1] AS order_id,
    cells[2] AS customer_id,
    cells[3] AS order_status,
    TRY_CAST(cells[4] AS TIMESTAMP) AS order_purchase_timestamp,
    TRY_CAST(cells[5] AS TIMESTAMP) AS order_approved_at,
    TRY_CAST(cells[6] AS TIMESTAMP) AS order_delivered_carrier_date,
    TRY_CAST(cells[7] AS TIMESTAMP) AS order_delivered_customer_date,
    TRY_CAST(cells[8] AS TIMESTAMP) AS order_estimated_delivery_date
FROM {{parsed_records}}
WHERE table_name = 'orders' AND reason IS NULL
