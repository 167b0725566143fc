SELECT
    drop_folder,
    file_name,
    CASE
        WHEN file_name NOT LIKE '%.csv' THEN NULL
        WHEN file_name ILIKE '%order%' THEN 'orders'
        WHEN file_name = 'shop_products_dataset.csv' THEN 'products'
        WHEN file_name NOT ILIKE '%product%' AND file_name NOT ILIKE '%geolocation%' THEN 'others'
    END AS task,
    if(task IS NULL, NULL, replace(replace(left(file_name, -4), 'shop_', ''), '_dataset', '')) AS table_name,
    count(*) FILTER (record_no > 0) AS record_count
FROM csv_records
GROUP BY drop_folder, file_name
