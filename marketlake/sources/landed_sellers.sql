SELECT
    cells[1] AS seller_id,
    cells[2] AS seller_zip_code_prefix,
    cells[3] AS seller_city,
    cells[4] AS seller_state
FROM {{parsed_records}}
WHERE table_name = 'sellers' AND reason IS NULL
