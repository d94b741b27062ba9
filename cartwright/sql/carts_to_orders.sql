SELECT * FROM batch_orders
