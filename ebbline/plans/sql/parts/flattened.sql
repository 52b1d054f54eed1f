-- The sound events of all shards in flat form.
SELECT
    table_suffix, event_date, real_date AS event_date_parsed, event_timestamp, event_name,
    coalesce(business_name, event_name) AS fintech_event_name, user_pseudo_id, user_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
    [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
    [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1] AS engagement_time_msec,
    [p.value.int_value FOR p IN event_params IF p.key = 'value'][1] AS deposit_amount_usd,
    e.traffic_source['source'] AS traffic_source, e.traffic_source['medium'] AS traffic_medium,
    e.geo['country'] AS country
FROM ${checked_events} e
-- The business name of each tracked event name.
LEFT JOIN (VALUES
    ('purchase', 'deposit_money'),
    ('begin_checkout', 'start_kyc_verification'),
    ('view_item', 'view_yield_rates'),
    ('add_to_cart', 'initiate_crypto_buy')
) aliases(event_name, business_name) USING (event_name)
WHERE len(fault_list) = 0
