SELECT
    canceled_orders // 2 * 2 AS bin_start,
    bin_start + 2 AS bin_end,
    count(*) AS row_count,
    count(DISTINCT seller_id) AS seller_count
FROM {{sellers_performance}}
GROUP BY 1
