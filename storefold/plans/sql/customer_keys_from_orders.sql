SELECT DISTINCT customer_id FROM order_changes WHERE customer_id IS NOT NULL
