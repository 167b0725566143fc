WITH
visits AS (
    SELECT customer_unique_id, list_sort(list(DISTINCT order_purchase_timestamp::DATE)) AS visited
    FROM {{standing_orders}} JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
),
people AS (
    SELECT coalesce(visited[2], max(visited[-1]) OVER ()) - visited[1] AS days, len(visited) > 1 AS came_back
    FROM visits
),
steps AS (
    SELECT
        days,
        (SELECT count(*) FROM people waiting WHERE waiting.days >= people.days) AS at_risk,
        count(*) FILTER (came_back) AS returned,
        count(*) FILTER (NOT came_back) AS censored
    FROM people
    GROUP BY days
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share
FROM steps
