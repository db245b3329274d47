SELECT order_id, customer_id, product_id, quantity, unit_price_local, currency_code, order_date,
       store_key, 'storefold-run' AS pipeline_run_id
FROM order_changes
WHERE currency_code IS NOT NULL AND regexp_full_match(currency_code, '[A-Z]{3}')
  AND customer_id > 0 AND order_id > 0 AND product_id > 0 AND quantity > 0
  AND order_date <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND store_key IS NOT NULL
  AND NOT isnan(unit_price_local) AND unit_price_local > 0
