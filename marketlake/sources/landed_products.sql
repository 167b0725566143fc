SELECT
    cells[1] AS product_id,
    cells[2] AS product_category_name,
    cells[3] AS product_name_lenght,
    cells[4] AS product_description_lenght,
    cells[5] AS product_photos_qty,
    cells[6] AS product_weight_g,
    cells[7] AS product_length_cm,
    cells[8] AS product_height_cm,
    cells[9] AS product_width_cm
FROM {{parsed_records}}
WHERE table_name = 'products' AND reason IS NULL
