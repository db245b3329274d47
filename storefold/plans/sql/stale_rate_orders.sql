SELECT currency_code, date_trunc('month', order_date)::DATE AS month,
       count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE rate_is_stale)::BIGINT AS stale_orders,
       CASE WHEN bool_or(rate_is_stale AND isnan(unit_price_local * quantity)) THEN 'NaN'::DOUBLE
            ELSE round(coalesce(sum(CASE WHEN rate_is_stale
                                          AND NOT isnan(unit_price_local * quantity)
                                         THEN (unit_price_local * quantity)::DECIMAL(38,6) END),
                                0), 2)::DOUBLE
       END AS stale_local_amount
FROM fact_orders
GROUP BY 1, 2
ORDER BY currency_code ASC NULLS LAST, month
