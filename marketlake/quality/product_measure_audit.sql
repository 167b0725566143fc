WITH
measures AS (SELECT unnest(names[3:]) AS measure FROM {{landed_columns}} WHERE table_name = 'products'),
cells AS (
    SELECT
        measure,
        trim(text, ' ') AS cell,
        CASE
            WHEN regexp_full_match(cell, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
            THEN cell::DOUBLE
        END AS number,
        CASE
            WHEN coalesce(cell, '') = '' THEN 'missing'
            WHEN number IS NULL THEN 'unreadable'
            WHEN isinf(number) THEN 'infinite'
            ELSE 'number'
        END AS class
    FROM products UNPIVOT INCLUDE NULLS (text FOR measure IN (COLUMNS('_lenght|_qty|_g$|_cm')))
)
SELECT
    measure,
    count(*) FILTER (class = 'missing') AS missing_cells,
    count(*) FILTER (class = 'number') AS number_cells,
    count(*) FILTER (class = 'infinite') AS infinite_cells,
    count(*) FILTER (class = 'unreadable') AS unreadable_cells,
    count(*) FILTER (class = 'number' AND number <= 0) AS non_positive_cells,
    avg(number) FILTER (class = 'number') AS mean_of_numbers,
    avg(coalesce(number, 0)) FILTER (class <> 'infinite') AS mean_after_cleaning
FROM measures LEFT JOIN cells USING (measure)
GROUP BY measure
