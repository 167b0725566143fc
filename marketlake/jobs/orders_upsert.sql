SELECT
    now.*,
    latest.update_id,
    CASE
        WHEN before.order_id IS NULL THEN 'inserted'
        WHEN now IS DISTINCT FROM before THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM {{updated_orders}} now
LEFT JOIN {{latest_updates}} latest ON latest.order_id = now.order_id
LEFT JOIN order_headers before ON before.order_id = now.order_id
