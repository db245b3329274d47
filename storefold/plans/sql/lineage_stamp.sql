SELECT order_id, updated_at, 'storefold-run' AS pipeline_run_id FROM order_changes
