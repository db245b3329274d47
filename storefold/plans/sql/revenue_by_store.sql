SELECT store_key,
       CASE WHEN bool_or(isnan(rev)) THEN 'NaN'::DOUBLE
            ELSE round(sum(CASE WHEN NOT isnan(rev) THEN rev::DECIMAL(38,6) END), 2)::DOUBLE
       END AS revenue,
       count(*)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM fact_rev
GROUP BY store_key
ORDER BY revenue DESC NULLS LAST, store_key ASC NULLS LAST
