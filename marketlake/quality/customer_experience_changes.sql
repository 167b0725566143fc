SELECT
    customer_id,
    concat_ws(
        ',',
        if(was.qty_orders IS DISTINCT FROM now.qty_orders, 'qty_orders', NULL),
        if(was.qty_reviews IS DISTINCT FROM now.qty_reviews, 'qty_reviews', NULL),
        if(was.last_order_date IS DISTINCT FROM now.last_order_date, 'last_order_date', NULL),
        if(was.ltv IS DISTINCT FROM now.ltv, 'ltv', NULL)
    ) AS changed_columns,
    was.qty_orders AS old_qty_orders, now.qty_orders AS new_qty_orders,
    was.qty_reviews AS old_qty_reviews, now.qty_reviews AS new_qty_reviews,
    was.last_order_date AS old_last_order_date, now.last_order_date AS new_last_order_date,
    was.ltv AS old_ltv, now.ltv AS new_ltv
FROM {{customer_experience}} was
JOIN (WITH order_headers AS {{updated_orders}} SELECT * FROM {{customer_experience}}) now USING (customer_id)
WHERE changed_columns <> ''
