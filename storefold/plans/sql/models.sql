-- Model CTEs shared by the reference queries (DuckDB dialect).
-- Trimming strips space, tab, CR and LF: ' ' || chr(9) || chr(13) || chr(10).
WITH
stg_orders AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price_local,
           upper(trim(currency_code, ' ' || chr(9) || chr(13) || chr(10))) AS currency_code,
           order_date,
           trim(store_key, ' ' || chr(9) || chr(13) || chr(10)) AS store_key,
           coalesce(cdc_operation, 'I') AS cdc_operation,
           coalesce(updated_at, order_date) AS updated_at,
           pipeline_run_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY coalesce(updated_at, order_date) DESC NULLS LAST,
                     customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                     product_name DESC NULLS LAST, category DESC NULLS LAST,
                     subcategory DESC NULLS LAST, quantity DESC NULLS LAST,
                     unit_price_local DESC NULLS LAST, currency_code DESC NULLS LAST,
                     store_key DESC NULLS LAST, order_date DESC NULLS LAST,
                     updated_at DESC NULLS LAST, cdc_operation DESC NULLS LAST,
                     pipeline_run_id DESC NULLS LAST) AS rn
        FROM order_changes)
    WHERE rn = 1
      AND coalesce(cdc_operation, 'I') <> 'D'
      AND (order_date AT TIME ZONE 'UTC')::DATE <= DATE '2026-11-30'
),
stg_exchange_rates AS (
    SELECT upper(trim(currency_code, ' ' || chr(9) || chr(13) || chr(10))) AS currency_code,
           rate_to_usd,
           upper(trim(base_currency, ' ' || chr(9) || chr(13) || chr(10))) AS base_currency,
           CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(rate_date, '%Y-%m-%d')::DATE END AS rate_date,
           try_cast(fetched_at AS TIMESTAMPTZ) AS fetched_at,
           pipeline_run_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY currency_code, rate_date
            ORDER BY fetched_at DESC NULLS LAST, rate_to_usd DESC NULLS LAST,
                     base_currency DESC NULLS LAST, pipeline_run_id DESC NULLS LAST) AS rn
        FROM fx_rates)
    WHERE rn = 1
),
rate_day AS (
    SELECT currency_code, rate_date, rate_to_usd
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY currency_code, rate_date
            ORDER BY fetched_at DESC NULLS LAST, rate_to_usd DESC NULLS LAST) AS rn
        FROM stg_exchange_rates
        WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL)
    WHERE rn = 1
),
orders_enriched AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.store_key, o.quantity,
           o.unit_price_local, o.currency_code,
           (o.order_date AT TIME ZONE 'UTC')::DATE AS order_date,
           o.pipeline_run_id,
           coalesce(r.rate_to_usd, 1.0::DOUBLE) AS rate_to_usd,
           o.unit_price_local * coalesce(r.rate_to_usd, 1.0::DOUBLE) AS unit_price_usd,
           (o.quantity * o.unit_price_local) * coalesce(r.rate_to_usd, 1.0::DOUBLE)
               AS total_amount_usd,
           r.rate_to_usd IS NULL AS rate_is_stale
    FROM stg_orders o
    LEFT JOIN rate_day r
      ON o.currency_code = r.currency_code
     AND (o.order_date AT TIME ZONE 'UTC')::DATE = r.rate_date
),
fact_orders AS (
    SELECT order_id, customer_id, store_key, product_id,
           CASE WHEN order_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
                THEN (year(order_date) * 10000 + month(order_date) * 100
                      + day(order_date))::BIGINT END AS date_key,
           currency_code, quantity, unit_price_local, rate_to_usd, unit_price_usd,
           total_amount_usd, rate_is_stale, order_date, pipeline_run_id
    FROM orders_enriched
),
fact_rev AS (
    SELECT *, coalesce(total_amount_usd, unit_price_local * quantity) AS rev
    FROM fact_orders
),
stg_customers AS (
    SELECT customer_id,
           trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS name,
           lower(trim(email, ' ' || chr(9) || chr(13) || chr(10))) AS email,
           trim(city, ' ' || chr(9) || chr(13) || chr(10)) AS city,
           upper(trim(country, ' ' || chr(9) || chr(13) || chr(10))) AS country,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(signup_date, '%Y-%m-%d')::DATE END AS signup_date,
           trim(customer_segment, ' ' || chr(9) || chr(13) || chr(10)) AS customer_segment
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY signup_date DESC NULLS LAST, name DESC NULLS LAST,
                     email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                     customer_segment DESC NULLS LAST, pipeline_run_id DESC NULLS LAST) AS rn
        FROM customer_records)
    WHERE rn = 1
),
customer_stats AS (
    SELECT customer_id,
           count(*) AS total_orders,
           CASE WHEN bool_or(isnan(total_amount_usd)) THEN 'NaN'::DOUBLE
                ELSE sum(CASE WHEN NOT isnan(total_amount_usd)
                              THEN total_amount_usd::DECIMAL(38,10) END)::DOUBLE
           END AS lifetime_value_usd,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM orders_enriched
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
dim_customers AS (
    SELECT c.customer_id, c.name, c.email, c.city, c.country, c.signup_date,
           c.customer_segment,
           coalesce(s.total_orders, 0)::BIGINT AS total_orders,
           coalesce(s.lifetime_value_usd, 0.0)::DOUBLE AS lifetime_value_usd,
           s.first_order_date, s.last_order_date,
           (DATE '2026-11-30' - s.last_order_date)::BIGINT AS days_since_last_order
    FROM stg_customers c
    LEFT JOIN customer_stats s ON c.customer_id = s.customer_id
),
dim_currency AS (
    SELECT currency_code, rate_to_usd AS latest_rate_to_usd, rate_date AS rate_as_of
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY currency_code
            ORDER BY rate_date DESC NULLS LAST, fetched_at DESC NULLS LAST,
                     rate_to_usd DESC NULLS LAST) AS rn
        FROM stg_exchange_rates
        WHERE currency_code IS NOT NULL)
    WHERE rn = 1
),
dim_store AS (
    SELECT store_key,
           'Store ' || store_key AS store_name,
           ['New York', 'London', 'Tokyo', 'São Paulo', 'Sydney'][b + 1] AS city,
           ['North America', 'Europe', 'Asia Pacific', 'Latin America', 'Asia Pacific'][b + 1]
               AS region,
           ['US', 'GB', 'JP', 'BR', 'AU'][b + 1] AS country
    FROM (
        SELECT store_key, (('0x' || substr(md5(store_key), 1, 8))::BIGINT % 5)::INTEGER AS b
        FROM (SELECT DISTINCT store_key FROM stg_orders WHERE store_key IS NOT NULL))
)
