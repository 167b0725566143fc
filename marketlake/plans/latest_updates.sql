SELECT * FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
