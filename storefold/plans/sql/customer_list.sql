SELECT c.customer_id, any_value(c.name) AS customer_name, any_value(c.city) AS city,
       any_value(c.country) AS country,
       coalesce(any_value(c.customer_segment), 'Unknown') AS segment,
       count(f.order_id)::BIGINT AS orders,
       CASE WHEN bool_or(isnan(f.rev)) THEN 'NaN'::DOUBLE
            ELSE round(coalesce(sum(CASE WHEN NOT isnan(f.rev)
                                         THEN f.rev::DECIMAL(38,6) END), 0), 2)::DOUBLE
       END AS revenue
FROM dim_customers c
LEFT JOIN fact_rev f ON c.customer_id = f.customer_id
GROUP BY c.customer_id
ORDER BY revenue DESC NULLS LAST, c.customer_id ASC
