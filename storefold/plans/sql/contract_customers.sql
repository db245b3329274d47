SELECT *,
       list_filter([
           CASE WHEN city IS NULL THEN 'city' END,
           CASE WHEN country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}')
                THEN 'country' END,
           CASE WHEN customer_id IS NULL OR customer_id <= 0 THEN 'customer_id' END,
           CASE WHEN customer_segment IS NULL THEN 'customer_segment' END,
           CASE WHEN email IS NULL THEN 'email' END,
           CASE WHEN name IS NULL OR length(name) < 1 THEN 'name' END,
           CASE WHEN signup_date IS NULL THEN 'signup_date' END
       ], lambda x: x IS NOT NULL) AS error_fields
FROM customer_records
