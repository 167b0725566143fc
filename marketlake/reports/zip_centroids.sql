WITH points AS (
    SELECT DISTINCT lpad(geolocation_zip_code_prefix, 5, '0') AS zip_code_prefix, geolocation_lat, geolocation_lng
    FROM geolocation
    WHERE regexp_full_match(geolocation_zip_code_prefix, '[0-9]{1,5}')
        AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
        AND NOT (geolocation_lat = 0 AND geolocation_lng = 0)
)
SELECT zip_code_prefix, count(*) AS point_count, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
FROM points
GROUP BY ALL
