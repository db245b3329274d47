SELECT *,
       list_filter([
           CASE WHEN currency_code IS NULL OR NOT regexp_full_match(currency_code, '[A-Z]{3}')
                THEN 'currency_code' END,
           CASE WHEN customer_id IS NULL OR customer_id <= 0 THEN 'customer_id' END,
           CASE WHEN order_date IS NULL OR order_date > TIMESTAMPTZ '2026-12-01 00:00:00+00'
                THEN 'order_date' END,
           CASE WHEN order_id IS NULL OR order_id <= 0 THEN 'order_id' END,
           CASE WHEN product_id IS NULL OR product_id <= 0 THEN 'product_id' END,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
           CASE WHEN store_key IS NULL THEN 'store_key' END,
           CASE WHEN unit_price_local IS NULL OR isnan(unit_price_local)
                     OR unit_price_local <= 0 THEN 'unit_price_local' END
       ], lambda x: x IS NOT NULL) AS error_fields
FROM order_changes
