SELECT c.customer_id, c.country, r.country_name, r.region
FROM stg_customers c
LEFT JOIN country_regions r ON c.country = r.country_code
