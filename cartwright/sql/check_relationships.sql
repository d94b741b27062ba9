SELECT 'fct_orders.customer_id' AS relationship, customer_id AS key_value, count(*) AS n
FROM fct_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'fct_order_items.order_id', order_id, count(*)
FROM fct_order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'fct_order_items.customer_id', customer_id, count(*)
FROM fct_order_items WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'fct_order_items.product_id', product_id, count(*)
FROM fct_order_items WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
GROUP BY product_id
