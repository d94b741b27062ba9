SELECT * FROM product_activity
