SELECT 'stg_orders' AS model, 'quantity' AS column_name, '> 0' AS expression,
       count(*) FILTER (WHERE quantity IS NOT NULL AND NOT quantity > 0)::BIGINT AS failing_rows
FROM stg_orders
UNION ALL
SELECT 'stg_orders', 'unit_price_local', '> 0',
       count(*) FILTER (WHERE unit_price_local IS NOT NULL
                        AND (isnan(unit_price_local) OR NOT unit_price_local > 0))::BIGINT
FROM stg_orders
UNION ALL
SELECT 'stg_exchange_rates', 'rate_to_usd', '> 0',
       count(*) FILTER (WHERE rate_to_usd IS NOT NULL
                        AND (isnan(rate_to_usd) OR NOT rate_to_usd > 0))::BIGINT
FROM stg_exchange_rates
UNION ALL
SELECT 'fact_orders', 'total_amount_usd', '>= 0',
       count(*) FILTER (WHERE total_amount_usd IS NOT NULL
                        AND (isnan(total_amount_usd) OR NOT total_amount_usd >= 0))::BIGINT
FROM fact_orders
