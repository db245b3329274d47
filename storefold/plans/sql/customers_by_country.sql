SELECT c.country,
       count(DISTINCT c.customer_id)::BIGINT AS customers,
       CASE WHEN bool_or(isnan(f.rev)) THEN 'NaN'::DOUBLE
            ELSE round(coalesce(sum(CASE WHEN NOT isnan(f.rev)
                                         THEN f.rev::DECIMAL(38,6) END), 0), 2)::DOUBLE
       END AS total_revenue
FROM dim_customers c
LEFT JOIN fact_rev f ON c.customer_id = f.customer_id
GROUP BY c.country
ORDER BY total_revenue DESC NULLS LAST, c.country ASC NULLS LAST
LIMIT 15
