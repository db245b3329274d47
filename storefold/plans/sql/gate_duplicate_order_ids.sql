SELECT count(*)::BIGINT AS dupe_count, count(*) = 0 AS passed, 'WARNING' AS severity
FROM (SELECT order_id FROM stg_orders
      WHERE (order_date AT TIME ZONE 'UTC')::DATE = DATE '2026-11-30'
      GROUP BY order_id HAVING count(*) > 1)
