SELECT order_id, total_amount FROM fct_orders WHERE total_amount < 0
