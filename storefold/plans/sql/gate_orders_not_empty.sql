SELECT count(*)::BIGINT AS cnt, count(*) > 0 AS passed, 'CRITICAL' AS severity
FROM stg_orders WHERE (order_date AT TIME ZONE 'UTC')::DATE = DATE '2026-11-30'
