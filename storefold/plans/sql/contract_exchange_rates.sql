SELECT currency_code, rate_to_usd, coalesce(base_currency, 'USD') AS base_currency, rate_date,
       fetched_at, pipeline_run_id,
       list_filter([
           CASE WHEN currency_code IS NULL OR NOT regexp_full_match(currency_code, '[A-Z]{3}')
                THEN 'currency_code' END,
           CASE WHEN rate_date IS NULL THEN 'rate_date' END,
           CASE WHEN rate_to_usd IS NULL OR isnan(rate_to_usd) OR rate_to_usd <= 0
                THEN 'rate_to_usd' END
       ], lambda x: x IS NOT NULL) AS error_fields
FROM fx_rates
