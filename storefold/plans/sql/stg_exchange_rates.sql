SELECT * FROM stg_exchange_rates
