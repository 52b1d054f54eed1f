SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, country,
    count(*) FILTER (incoming) AS inflows,
    count(*) FILTER (NOT incoming) AS outflows,
    coalesce(sum(deposit_amount_usd) FILTER (incoming), 0)::BIGINT AS inflow_usd,
    coalesce(sum(deposit_amount_usd) FILTER (NOT incoming), 0)::BIGINT AS outflow_usd,
    inflow_usd - outflow_usd AS net_usd
FROM (SELECT DISTINCT * FROM ${cash_events} WHERE event_timestamp IS NOT NULL)
GROUP BY hour_start, country
