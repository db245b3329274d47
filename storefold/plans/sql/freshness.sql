SELECT max(order_date) AS latest_order, min(order_date) AS earliest_order,
       count(DISTINCT pipeline_run_id)::BIGINT AS pipeline_runs, count(*)::BIGINT AS total_rows
FROM fact_orders
