WITH
states AS (
    SELECT order_id, lower(order_status) AS order_status, NULL AS exported_at, NULL AS update_id FROM order_headers
    UNION ALL
    SELECT DISTINCT order_id, lower(order_status), exported_at, update_id FROM order_updates
),
changes AS (
    SELECT * FROM states
    WINDOW life AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER life = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER life
)
SELECT
    order_id,
    row_number() OVER life AS version_no,
    order_status,
    exported_at AS valid_from,
    lead(exported_at) OVER life AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST, update_id)
