WITH dated AS (FROM ${dated_events}),
balances AS (
    SELECT user_pseudo_id, event_date_parsed AS day,
        sum(if(incoming, 1, -1) * deposit_amount_usd)
            OVER (PARTITION BY user_pseudo_id ORDER BY event_date_parsed) AS balance
    FROM ${cash_events} WHERE event_date_parsed IS NOT NULL
),
calendar AS (
    SELECT user_pseudo_id, flight_day,
        unnest(generate_series(min(day), (SELECT max(event_date_parsed) - 14 FROM flat_events), INTERVAL 1 DAY))::DATE
            AS day
    FROM balances JOIN ${capital_flight} USING (user_pseudo_id)
    WHERE balance > 0 GROUP BY user_pseudo_id, flight_day
),
cases AS (
    SELECT c.user_pseudo_id, c.day, flight_day - c.day AS ahead,
        count(*) FILTER (event_name = 'login' AND e.day > c.day - 7)
            < count(*) FILTER (event_name = 'login' AND e.day <= c.day - 7) AS login_drop,
        count(*) FILTER (e.day >= c.day - 1) = 0 AS silence
    FROM calendar c LEFT JOIN dated e ON e.user_pseudo_id = c.user_pseudo_id AND e.day BETWEEN c.day - 13 AND c.day
    WHERE flight_day IS NULL OR c.day < flight_day
    GROUP BY c.user_pseudo_id, c.day, flight_day
),
signals AS (SELECT unnest(['login_drop', 'deposit_slowdown', 'silence']) AS signal),
users AS (
    SELECT signal, count(*) AS days, count(*) FILTER (ahead <= 14) AS critical, count(*) FILTER (shown) AS raised,
        count(*) FILTER (shown AND ahead <= 14) AS hits, max(ahead) FILTER (shown AND ahead <= 14) AS lead_days
    FROM (
        SELECT *, CASE signal WHEN 'login_drop' THEN login_drop WHEN 'silence' THEN silence
            ELSE velocity_change < 0 END AS shown
        FROM cases LEFT JOIN ${deposit_deceleration} USING (user_pseudo_id, day), signals
    )
    GROUP BY signal, user_pseudo_id
)
SELECT signal, ifnull(sum(days), 0)::BIGINT AS cases, ifnull(sum(critical), 0)::BIGINT AS critical_cases,
    ifnull(sum(raised), 0)::BIGINT AS alerts, ifnull(sum(hits), 0)::BIGINT AS true_alerts,
    count(*) FILTER (critical > 0) AS flight_users, count(lead_days) AS warned_users, avg(lead_days) AS mean_lead_days
FROM signals LEFT JOIN users USING (signal)
GROUP BY signal
