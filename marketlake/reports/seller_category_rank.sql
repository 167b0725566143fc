SELECT
    seller_id,
    product_category_name,
    count(*) AS item_count,
    row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, product_category_name NULLS LAST)
        AS category_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY seller_id) AS item_share
FROM order_items LEFT JOIN products USING (product_id)
GROUP BY seller_id, product_category_name
