WITH columns AS (
    SELECT table_name, unnest(names) AS column_name FROM {{landed_columns}}
), cells AS (
    SELECT table_name, accepted, unnest(names) AS column_name, unnest(kinds) AS kind, unnest(cells) AS cell
    FROM {{named_records}}
), stored AS (
    SELECT *, CASE
        WHEN NOT accepted THEN NULL
        WHEN kind = 'time' THEN nullif(cell, '')
        WHEN kind <> 'text' THEN TRY_CAST(cell AS DECIMAL(12, 2))::VARCHAR
        WHEN NOT regexp_matches(column_name, '_lenght|_qty|_g$|_cm') THEN cell
        WHEN regexp_full_match(trim(cell, ' '), '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
            THEN (TRY_CAST(trim(cell, ' ') AS DOUBLE) + 0)::VARCHAR
        ELSE '0.0'
    END AS value
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (accepted) AS loaded_rows,
    count(*) FILTER (NOT accepted) AS rejected_rows,
    count(*) FILTER (accepted AND value IS NULL) AS null_cells,
    count(DISTINCT value) AS distinct_values
FROM columns LEFT JOIN stored USING (table_name, column_name)
GROUP BY ALL
