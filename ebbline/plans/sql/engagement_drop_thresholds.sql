WITH signals AS (
    SELECT *, fintech_event_name = signal AS counted
    FROM (
        SELECT *, unnest(['view_yield_rates', 'initiate_crypto_buy', 'start_kyc_verification']) AS signal
        FROM ${dated_events}
    )
)
SELECT * FROM ${drop_outcomes}
