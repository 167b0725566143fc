WITH facts AS (
    SELECT
        order_id, price, customer_state,
        year(order_purchase_timestamp) AS purchase_year,
        coalesce(product_category_name_english, nullif(product_category_name, '')) AS category
    FROM {{sales}}
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
)
SELECT
    grouping(purchase_year) = 0 AS by_year,
    grouping(customer_state) = 0 AS by_state,
    grouping(category) = 0 AS by_category,
    purchase_year, customer_state, category,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0) AS revenue
FROM facts
GROUP BY CUBE (purchase_year, customer_state, category)
HAVING count(*) > 0
