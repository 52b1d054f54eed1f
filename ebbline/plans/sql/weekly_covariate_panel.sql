WITH users AS ${feature_snapshot},
before AS (
    SELECT p.user_pseudo_id, period, churn_event, event_name = 'login' AS login, deposit_amount_usd AS usd,
        fintech_event_name = 'deposit_money' AS deposit,
        make_timestamp(event_timestamp) >= period_start - INTERVAL 168 HOUR AS last_week
    FROM ${periods} p
    LEFT JOIN flat_events e ON e.user_pseudo_id = p.user_pseudo_id
        AND make_timestamp(event_timestamp) < period_start
        AND make_timestamp(event_timestamp) >= period_start - INTERVAL 336 HOUR
)
SELECT user_pseudo_id, period, churn_event,
    count(*) FILTER (login AND last_week) AS prior_logins,
    count(*) FILTER (deposit AND last_week) AS prior_deposits,
    coalesce(sum(usd) FILTER (deposit AND last_week), 0)::BIGINT AS prior_deposit_usd,
    (prior_logins < count(*) FILTER (login AND NOT last_week))::INT AS login_dropped
FROM before
GROUP BY user_pseudo_id, period, churn_event
