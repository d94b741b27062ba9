SELECT * FROM batch_products
