SELECT
    table_name,
    cells[1] AS party_id,
    if(table_name = 'customers', cells[2], NULL) AS customer_unique_id,
    cells[-3] AS zip_code_prefix,
    cells[-2] AS city,
    cells[-1] AS state
FROM {{parsed_records}}
WHERE table_name IN ('customers', 'sellers') AND reason IS NULL
