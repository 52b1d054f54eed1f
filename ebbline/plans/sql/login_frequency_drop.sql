SELECT user_pseudo_id,
    count(*) FILTER (hours_ago < 168) AS recent_logins,
    count(*) FILTER (hours_ago >= 168) AS prior_logins,
    recent_logins / 7 AS recent_per_day,
    prior_logins / 7 AS prior_per_day,
    (prior_logins - recent_logins) / 7 AS drop_per_day,
    (prior_logins - recent_logins) / nullif(prior_logins, 0) AS drop_share
FROM ${aged_events}
WHERE event_name = 'login' AND hours_ago < 336
GROUP BY user_pseudo_id
