SELECT * FROM {{landed_order_reviews}}
