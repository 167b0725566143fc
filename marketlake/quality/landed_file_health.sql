WITH files AS (
    SELECT
        drop_folder,
        file_name,
        table_name,
        bool_or(record_no = 0 AND replace(replace(record_text, '"', ''), chr(65279), '') = array_to_string(names, ','))
            AS header_ok
    FROM csv_records JOIN {{landed_columns}} ON file_name = 'shop_' || table_name || '_dataset.csv'
    GROUP BY ALL
)
SELECT
    files.*,
    count(record_no) AS record_count,
    count(*) FILTER (reason = 'quoting') AS bad_quoting,
    count(*) FILTER (reason = 'field_count') AS bad_field_count,
    count(*) FILTER (reason = 'value') AS bad_value,
    count(reason) / nullif(count(record_no), 0) AS rejected_share
FROM files LEFT JOIN {{parsed_records}} USING (drop_folder, file_name)
GROUP BY ALL
