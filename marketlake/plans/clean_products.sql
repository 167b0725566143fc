SELECT
    product_id,
    product_category_name,
    CASE
        WHEN regexp_full_match(
            trim(COLUMNS('_lenght|_qty|_g$|_cm'), ' '),
            '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)'
        )
        THEN trim(COLUMNS('_lenght|_qty|_g$|_cm'), ' ')::DOUBLE
        ELSE 0
    END
FROM products
