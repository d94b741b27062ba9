SELECT order_id, order_date AS invalid_date FROM fct_orders WHERE order_date > DATE '2026-07-01'
