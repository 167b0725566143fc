-- Each ordered pair of different products, with the number of orders that hold both.
SELECT a.product_id AS product, b.product_id AS partner, count(DISTINCT order_id) AS shared
FROM order_items a JOIN order_items b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
