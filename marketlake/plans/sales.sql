SELECT * FROM (SELECT DISTINCT * FROM order_items) JOIN {{standing_orders}} USING (order_id)
