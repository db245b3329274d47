SELECT sum(unit_price_local * quantity) AS total,
       coalesce(sum(unit_price_local * quantity), 0) > 0
           AND NOT isnan(coalesce(sum(unit_price_local * quantity), 0)) AS passed,
       'CRITICAL' AS severity
FROM stg_orders WHERE (order_date AT TIME ZONE 'UTC')::DATE = DATE '2026-11-30'
