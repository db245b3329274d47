SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE customer_id IS NULL) / count(*) END::DOUBLE AS null_rate,
       coalesce(CASE WHEN count(*) = 0 THEN NULL
                     ELSE count(*) FILTER (WHERE customer_id IS NULL) / count(*) END, 0) < 0.01
           AS passed,
       'CRITICAL' AS severity
FROM stg_orders WHERE (order_date AT TIME ZONE 'UTC')::DATE = DATE '2026-11-30'
