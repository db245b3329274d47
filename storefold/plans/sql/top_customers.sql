SELECT f.customer_id,
       coalesce(any_value(c.name), 'Customer #' || f.customer_id::VARCHAR) AS customer_name,
       CASE WHEN bool_or(isnan(f.rev)) THEN 'NaN'::DOUBLE
            ELSE round(sum(CASE WHEN NOT isnan(f.rev) THEN f.rev::DECIMAL(38,6) END), 2)::DOUBLE
       END AS lifetime_revenue,
       count(*)::BIGINT AS total_orders
FROM fact_rev f
JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id
ORDER BY lifetime_revenue DESC NULLS LAST, f.customer_id ASC
LIMIT 10
