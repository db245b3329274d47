SELECT currency_code,
       CASE WHEN bool_or(isnan(unit_price_local * quantity)) THEN 'NaN'::DOUBLE
            ELSE round(sum(CASE WHEN NOT isnan(unit_price_local * quantity)
                                THEN (unit_price_local * quantity)::DECIMAL(38,6) END), 2)::DOUBLE
       END AS revenue_local,
       count(*)::BIGINT AS orders
FROM fact_orders
GROUP BY currency_code
ORDER BY revenue_local DESC NULLS LAST, currency_code ASC NULLS LAST
LIMIT 10
