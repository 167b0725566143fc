-- A frequent set is grown by one greater category at a time, keeping the orders that hold it.
WITH RECURSIVE
members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM order_items JOIN products USING (product_id)
    WHERE product_category_name <> ''
),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM members),
held(order_id, categories, set_size, last) AS (
    SELECT order_id, category, 1, category FROM members
    QUALIFY count(*) OVER (PARTITION BY category) >= (SELECT greatest(3, n / 1000) FROM baskets)
    UNION ALL
    SELECT order_id, categories || '|' || category, set_size + 1, category
    FROM held JOIN members USING (order_id)
    WHERE category > last
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= (SELECT greatest(3, n / 1000) FROM baskets)
)
SELECT categories, set_size, count(*) AS order_count, count(*) / (SELECT n FROM baskets) AS support
FROM held
GROUP BY categories, set_size
