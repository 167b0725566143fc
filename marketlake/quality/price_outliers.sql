WITH
items AS (
    SELECT DISTINCT *, CAST(price * 100 AS BIGINT) AS cents FROM order_items
    WHERE product_id IS NOT NULL AND price IS NOT NULL
),
usual AS (SELECT product_id, median(cents) AS middle FROM items GROUP BY ALL HAVING count(*) >= 5 AND middle > 0)
SELECT
    order_id, order_item_id, product_id, seller_id, price,
    middle / 100 AS median_price,
    if(cents > middle, 'high', 'low') AS direction
FROM items JOIN usual USING (product_id)
WHERE cents > 5 * middle OR 5 * cents < middle
