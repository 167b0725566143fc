WITH
lookups(table_name, file_name, width) AS (
    VALUES
        ('geolocation', 'shop_geolocation_dataset.csv', 5),
        ('category_translation', 'product_category_name_translation.csv', 2)
),
records AS (
    SELECT
        *,
        if(table_name = 'geolocation', cells[2:3], []) AS degrees,
        [cell FOR cell IN degrees IF NOT regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)?')]
            AS unreadable,
        well_quoted AND len(cells) = width AND unreadable = [] AS loaded,
        len([cell FOR cell IN degrees IF cell = '']) AS empty_numbers,
        len([cell FOR cell IN cells IF cell = '']) AS empty_fields
    FROM lookups LEFT JOIN {{split_records}} USING (file_name)
)
SELECT
    table_name,
    count(record_no) FILTER (loaded) AS loaded_rows,
    count(record_no) FILTER (NOT loaded) AS rejected_rows,
    coalesce(sum(empty_numbers) FILTER (loaded), 0) AS null_cells,
    coalesce(sum(empty_fields - empty_numbers) FILTER (loaded), 0) AS empty_cells
FROM records
GROUP BY table_name
