WITH cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell
    FROM {{parsed_records}}
    WHERE reason IS NULL OR reason = 'value'
)
SELECT
    table_name,
    column_name,
    count(*) AS cell_count,
    count(*) FILTER (cell = '') AS empty_cells,
    count(*) FILTER (regexp_full_match(trim(cell, ' '), '[+-]?[0-9]+')) AS integer_cells,
    count(*) FILTER (regexp_full_match(trim(cell, ' '), '[+-]?[0-9]+\.[0-9]+')) AS decimal_cells,
    CASE cell_count WHEN integer_cells THEN 'integer' WHEN integer_cells + decimal_cells THEN 'float' ELSE 'text' END
        AS inferred_type
FROM cells
GROUP BY table_name, column_name
