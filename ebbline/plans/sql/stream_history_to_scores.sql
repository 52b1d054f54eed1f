WITH all_events AS (FROM flat_events UNION ALL BY NAME FROM ${stream_flatten_events}),
users AS (WITH flat_events AS (FROM all_events) FROM ${feature_snapshot})
SELECT user_pseudo_id, first_seen, users.last_seen, total_sessions, users.total_events, unique_pages_viewed,
    users.primary_country, churned, (SELECT max(model_version) FROM model_weights) AS model_version,
    log_odds, round(score, 6) AS churn_score, risk_band
FROM users JOIN ${scores} USING (user_pseudo_id)
