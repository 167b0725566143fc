SELECT * FROM order_headers
WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT ILIKE '%cancel%'
