SELECT order_id, order_date FROM fct_orders WHERE order_date > DATE '2026-07-01' OR order_date < DATE '2020-01-01'
