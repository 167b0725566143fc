WITH
places AS {{zip_centroids}},
trips AS (
    SELECT
        price,
        freight_value,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
        )) AS km
    FROM (SELECT DISTINCT * FROM order_items)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN order_headers USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN places a
        ON a.zip_code_prefix
            = if(length(seller_zip_code_prefix) BETWEEN 1 AND 5, lpad(seller_zip_code_prefix, 5, '0'), NULL)
    LEFT JOIN places b
        ON b.zip_code_prefix
            = if(length(customer_zip_code_prefix) BETWEEN 1 AND 5, lpad(customer_zip_code_prefix, 5, '0'), NULL)
)
SELECT
    CAST(floor(km / 250) * 250 AS INT) AS band_km,
    count(*) AS item_count,
    avg(km) AS mean_km,
    coalesce(sum(freight_value), 0) AS freight,
    coalesce(sum(price), 0) AS revenue,
    freight::DOUBLE / nullif(revenue, 0) AS freight_ratio
FROM trips
GROUP BY 1
