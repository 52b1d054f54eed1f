SELECT user_pseudo_id, fintech_event_name,
    count(*) FILTER (hours_ago < 168) AS recent_events,
    count(*) FILTER (hours_ago >= 168) AS prior_events,
    recent_events / 7 AS recent_per_day,
    prior_events / 7 AS prior_per_day,
    (prior_events - recent_events) / 7 AS drop_per_day,
    (prior_events - recent_events) / nullif(prior_events, 0) AS drop_share
FROM ${aged_events}
WHERE fintech_event_name IN ('view_yield_rates', 'initiate_crypto_buy', 'start_kyc_verification', 'deposit_money')
    AND hours_ago < 336
GROUP BY user_pseudo_id, fintech_event_name
