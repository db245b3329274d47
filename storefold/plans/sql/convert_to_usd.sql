SELECT o.order_id,
       o.quantity * o.unit_price_local AS amount_local,
       o.quantity * o.unit_price_local * coalesce(r.rate_to_usd, 1.0::DOUBLE) AS amount_usd
FROM stg_orders o
LEFT JOIN rate_day r
  ON o.currency_code = r.currency_code
 AND (o.order_date AT TIME ZONE 'UTC')::DATE = r.rate_date
