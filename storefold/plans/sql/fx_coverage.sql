SELECT count(*)::BIGINT AS total_currencies, min(rate_date) AS earliest_rate,
       max(rate_date) AS latest_rate
FROM stg_exchange_rates
