SELECT f.order_id, f.customer_id
FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id)
