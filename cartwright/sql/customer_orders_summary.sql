SELECT * FROM customer_orders_summary
