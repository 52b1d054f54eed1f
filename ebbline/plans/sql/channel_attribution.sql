SELECT first_touch_source, first_touch_medium,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    count(*) FILTER (had_deposit) AS deposit_sessions,
    deposit_sessions / sessions AS deposit_rate,
    coalesce(sum(usd), 0)::BIGINT AS deposit_usd,
    avg(is_bounce::INT) AS bounce_rate
FROM ${known_sessions}
LEFT JOIN (SELECT user_pseudo_id, ga_session_id, sum(usd) AS usd FROM ${deposits} GROUP BY ALL)
    USING (user_pseudo_id, ga_session_id)
GROUP BY first_touch_source, first_touch_medium
