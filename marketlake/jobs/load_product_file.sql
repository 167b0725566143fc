WITH products AS {{landed_products}}
SELECT * FROM {{clean_products}}
