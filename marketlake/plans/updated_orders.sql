SELECT * FROM main.order_headers WHERE order_id NOT IN (SELECT order_id FROM order_updates)
UNION ALL
SELECT * EXCLUDE (update_id, exported_at) FROM {{latest_updates}}
