SELECT pipeline_run_id, count(*)::BIGINT AS records,
       min(order_date) AS earliest_order, max(order_date) AS latest_order
FROM fact_orders
GROUP BY pipeline_run_id
ORDER BY earliest_order ASC NULLS LAST, pipeline_run_id ASC NULLS LAST
