SELECT order_item_id, order_id, product_id, quantity FROM fct_order_items WHERE quantity <= 0
