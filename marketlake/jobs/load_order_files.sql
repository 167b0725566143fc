WITH
records AS {{parsed_records}},
cells AS (
    SELECT table_name, unnest(names) AS name, unnest(kinds) AS kind, unnest(cells) AS cell
    FROM records WHERE reason IS NULL
)
SELECT
    table_name,
    (SELECT count(*) FROM records r WHERE r.table_name = t.table_name AND reason IS NULL) AS loaded_rows,
    (SELECT count(reason) FROM records r WHERE r.table_name = t.table_name) AS rejected_rows,
    count(*) FILTER (cell = '' AND kind <> 'text') AS null_cells,
    count(*) FILTER (cell = '' AND kind = 'text') AS empty_cells,
    sum(TRY_CAST(if(name IN ('price', 'payment_value'), cell, NULL) AS DECIMAL(12, 2))) AS amount,
    max(TRY_CAST(if(kind = 'time', cell, NULL) AS TIMESTAMP)) AS latest_time
FROM (SELECT table_name FROM {{landed_columns}} WHERE table_name LIKE 'order%') t
LEFT JOIN cells USING (table_name)
GROUP BY table_name
