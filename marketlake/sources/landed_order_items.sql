SELECT
    drop_folder,
    cells[1] AS order_id,
    TRY_CAST(cells[2] AS INT) AS order_item_id,
    cells[3] AS product_id,
    cells[4] AS seller_id,
    TRY_CAST(cells[5] AS TIMESTAMP) AS shipping_limit_date,
    TRY_CAST(cells[6] AS DECIMAL(12, 2)) AS price,
    TRY_CAST(cells[7] AS DECIMAL(12, 2)) AS freight_value
FROM {{parsed_records}}
WHERE table_name = 'order_items' AND reason IS NULL
