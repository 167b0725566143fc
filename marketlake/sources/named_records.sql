-- Each data record of a declared table in the later drops, with its cells put in order by its file's header.
WITH texts AS (
    SELECT * REPLACE (if(record_no = 0, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) AS record_text)
    FROM csv_later_records
), split AS (
    SELECT
        *,
        regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
        [
            if(field LIKE '"%', replace(substr(field, 2, length(field) - 2), '""', '"'), field)
            FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM texts
), headers AS (
    SELECT drop_folder, file_name, [lower(trim(field, ' ')) FOR field IN fields] AS header
    FROM split WHERE record_no = 0 AND well_quoted
), declared AS (
    SELECT * FROM {{landed_columns}}
    UNION ALL
    SELECT 'order_updates', ['update_id', 'exported_at'] || names, ['id', 'time'] || kinds
    FROM {{landed_columns}} WHERE table_name = 'orders'
), ordered AS (
    SELECT *, [fields[list_position(header, name)] FOR name IN names] AS cells
    FROM split
    JOIN declared ON file_name = 'shop_' || table_name || '_dataset.csv'
    LEFT JOIN headers USING (drop_folder, file_name)
    WHERE record_no > 0
)
SELECT
    table_name, names, kinds, cells, record_text,
    coalesce(well_quoted AND list_has_all(header, names) AND len(fields) = len(header) AND [
        i FOR i IN generate_series(1, len(names))
        IF (cells[i] <> '' OR names[i] IN ('update_id', 'exported_at')) AND NOT CASE kinds[i]
            WHEN 'id' THEN regexp_full_match(cells[i], '[0-9]{1,18}')
            WHEN 'int' THEN regexp_full_match(cells[i], '-?[0-9]{1,9}')
            WHEN 'money' THEN regexp_full_match(cells[i], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            WHEN 'time' THEN cells[i] >= '0001' AND length(cells[i]) = 19
                AND TRY_CAST(cells[i] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM cells[i]
            ELSE true
        END
    ] = [], false) AS accepted
FROM ordered
