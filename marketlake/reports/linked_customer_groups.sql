WITH RECURSIVE
ties AS (
    SELECT customer_id, 'person ' || customer_unique_id AS tie FROM customers WHERE customer_unique_id <> ''
    UNION
    SELECT customer_id, 'review ' || review_id
    FROM customers JOIN order_headers USING (customer_id) JOIN order_reviews USING (order_id)
    WHERE review_id <> ''
),
links AS (SELECT DISTINCT a.customer_id AS source, b.customer_id AS target FROM ties a JOIN ties b USING (tie)),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT origin, target FROM reached JOIN links ON source = customer_id WHERE target > origin
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_accounts,
    count(DISTINCT nullif(customer_unique_id, '')) OVER (PARTITION BY group_id) AS group_people
FROM members JOIN customers USING (customer_id)
