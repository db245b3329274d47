SELECT count(*)::BIGINT AS total_orders,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       CASE WHEN bool_or(isnan(rev)) THEN 'NaN'::DOUBLE
            ELSE round(sum(CASE WHEN NOT isnan(rev) THEN rev::DECIMAL(38,6) END), 2)::DOUBLE
       END AS total_revenue,
       CASE WHEN bool_or(isnan(rev)) THEN 'NaN'::DOUBLE
            ELSE round(sum(CASE WHEN NOT isnan(rev) THEN rev::DECIMAL(38,6) END)
                       / count(rev), 2)::DOUBLE
       END AS avg_order_value,
       count(DISTINCT currency_code)::BIGINT AS currencies_used,
       count(DISTINCT store_key)::BIGINT AS stores
FROM fact_rev
