WITH order_headers AS {{updated_orders}}
SELECT
    *,
    EXISTS (
        SELECT 1 FROM order_items item JOIN order_updates USING (order_id) WHERE item.seller_id = scorecard.seller_id
    ) AS refreshed
FROM {{sellers_performance}} scorecard
