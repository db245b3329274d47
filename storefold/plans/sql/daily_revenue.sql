SELECT order_date AS order_day,
       CASE WHEN bool_or(isnan(rev)) THEN 'NaN'::DOUBLE
            ELSE round(sum(CASE WHEN NOT isnan(rev) THEN rev::DECIMAL(38,6) END), 2)::DOUBLE
       END AS daily_revenue,
       count(*)::BIGINT AS daily_orders
FROM fact_rev
GROUP BY order_date
ORDER BY order_day
