-- Every version known when a month closed, for every month; then the latest per order.
, months AS (
    SELECT DISTINCT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month
    FROM order_changes WHERE order_date IS NOT NULL
),
closing AS (
    SELECT *, row_number() OVER (
        PARTITION BY month, order_id
        ORDER BY coalesce(updated_at, order_date) DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 product_name DESC NULLS LAST, category DESC NULLS LAST,
                 subcategory DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price_local DESC NULLS LAST, currency_code DESC NULLS LAST,
                 store_key DESC NULLS LAST, order_date DESC NULLS LAST,
                 updated_at DESC NULLS LAST, cdc_operation DESC NULLS LAST,
                 pipeline_run_id DESC NULLS LAST) AS rn
    FROM order_changes, months
    WHERE coalesce(updated_at, order_date) IS NULL
       OR (coalesce(updated_at, order_date) AT TIME ZONE 'UTC') < month + INTERVAL 1 MONTH
),
closed AS (
    SELECT month, order_id, quantity * unit_price_local * coalesce(rate_to_usd, 1.0) AS rev
    FROM (SELECT *, (order_date AT TIME ZONE 'UTC')::DATE AS day,
                 upper(trim(currency_code, ' ' || chr(9) || chr(13) || chr(10))) AS code
          FROM closing WHERE rn = 1 AND coalesce(cdc_operation, 'I') <> 'D') c
    LEFT JOIN rate_day r ON r.currency_code = code AND r.rate_date = day
    WHERE date_trunc('month', day) = month AND day <= DATE '2026-11-30'
),
present AS (
    SELECT date_trunc('month', order_date)::DATE AS month, order_id, rev FROM fact_rev
)
SELECT month, count(c.order_id) AS closed_orders, count(p.order_id) AS current_orders,
       count(*) - count(c.order_id) AS added_orders, count(*) - count(p.order_id) AS removed_orders,
       round(coalesce(sum(CASE WHEN NOT isnan(c.rev) THEN c.rev::DECIMAL(38,6) END), 0), 2)::DOUBLE
           AS closed_revenue,
       round(coalesce(sum(CASE WHEN NOT isnan(p.rev) THEN p.rev::DECIMAL(38,6) END), 0), 2)::DOUBLE
           AS current_revenue
FROM closed c FULL JOIN present p USING (month, order_id)
GROUP BY month
