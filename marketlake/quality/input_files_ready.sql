WITH folders AS (SELECT drop_folder, list(DISTINCT file_name) AS files FROM csv_records GROUP BY ALL)
SELECT
    drop_folder,
    len([name FOR name IN files IF name ILIKE '%.csv']) AS csv_files,
    csv_files > 0 AS has_csv,
    coalesce(array_to_string([
        name
        FOR name IN ['customers', 'order_items', 'order_payments', 'order_reviews', 'orders', 'products', 'sellers']
        IF NOT list_contains(files, 'shop_' || name || '_dataset.csv')
    ], ','), '') AS missing_tables,
    missing_tables = '' AS complete
FROM folders
