SELECT row_number() OVER (ORDER BY qty_orders DESC, customer_id) AS place, customer_id, qty_orders, last_order_date, ltv
FROM {{customer_experience}}
QUALIFY place <= 100
