WITH
sets AS {{frequent_category_sets}},
splits AS (
    SELECT string_split(categories, '|') AS members, unnest(members) AS next_category, order_count
    FROM sets
    WHERE set_size > 1
)
SELECT
    rest.categories,
    next_category,
    splits.order_count,
    splits.order_count / rest.order_count AS confidence,
    confidence / alone.support AS lift
FROM splits
JOIN sets rest ON rest.categories = array_to_string([name FOR name IN members IF name <> next_category], '|')
JOIN sets alone ON alone.categories = next_category
WHERE confidence >= 0.125
