SELECT (SELECT count(*) FROM order_changes)::BIGINT AS raw_rows,
       (SELECT count(*) FROM stg_orders)::BIGINT AS staged_rows,
       (SELECT count(*) FROM fact_orders)::BIGINT AS mart_rows,
       (SELECT count(*) FROM (SELECT order_id FROM fact_orders GROUP BY order_id
                              HAVING count(*) > 1))::BIGINT AS duplicate_count
