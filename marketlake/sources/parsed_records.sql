-- Each data record of a landed table with its cells as text, and the reason if it is rejected.
WITH checked AS (
    SELECT
        *,
        [
            names[i] FOR i IN generate_series(1, len(names))
            IF cells[i] <> '' AND NOT CASE kinds[i]
                WHEN 'int' THEN regexp_full_match(cells[i], '-?[0-9]{1,9}')
                WHEN 'money' THEN regexp_full_match(cells[i], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                WHEN 'time' THEN cells[i] >= '0001' AND length(cells[i]) = 19
                    AND TRY_CAST(cells[i] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM cells[i]
                ELSE true
            END
        ][1] AS unreadable
    FROM {{split_records}} JOIN {{landed_columns}} ON file_name = 'shop_' || table_name || '_dataset.csv'
)
SELECT
    * EXCLUDE (well_quoted, unreadable),
    CASE
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(cells) <> len(names) THEN 'field_count'
        WHEN unreadable IS NOT NULL THEN 'value'
    END AS reason,
    if(reason = 'value', unreadable, NULL) AS bad_column
FROM checked
