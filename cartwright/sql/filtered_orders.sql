SELECT * FROM filtered_orders
