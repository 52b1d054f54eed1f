WITH calendar AS (
    SELECT unnest(generate_series(min(event_date_parsed), max(event_date_parsed), INTERVAL 1 DAY))::DATE AS day
    FROM flat_events
)
SELECT day,
    coalesce(sum(deposit_amount_usd) FILTER (incoming), 0)::BIGINT AS inflow_usd,
    coalesce(sum(deposit_amount_usd) FILTER (NOT incoming), 0)::BIGINT AS outflow_usd,
    inflow_usd - outflow_usd AS net_usd,
    (sum(inflow_usd - outflow_usd) OVER (ORDER BY day))::BIGINT AS running_net_usd,
    count(incoming) - count(deposit_amount_usd) AS unpriced_events
FROM calendar LEFT JOIN ${cash_events} ON event_date_parsed = day
GROUP BY day
