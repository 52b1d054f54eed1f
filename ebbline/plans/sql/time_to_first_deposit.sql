WITH starts AS (
    SELECT user_pseudo_id, latest, min(event_timestamp) AS started
    FROM ${aged_events} WHERE fintech_event_name = 'start_kyc_verification' GROUP BY ALL
),
waits AS (
    SELECT count(d.event_timestamp) > 0 AS funded,
        (coalesce(min(d.event_timestamp), latest) - started) // 86_400_000_000 + 1 AS days
    FROM starts s
    LEFT JOIN ${deposits} d ON d.user_pseudo_id = s.user_pseudo_id AND d.event_timestamp >= started
    GROUP BY s.user_pseudo_id, latest, started
),
daily AS (
    SELECT day_number, count(*) AS at_risk, count(*) FILTER (day_number = days AND funded) AS funded_users,
        count(*) FILTER (day_number = days AND NOT funded) AS censored_users
    FROM (SELECT *, unnest(generate_series(1, days))::INT AS day_number FROM waits)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - funded_users / at_risk) OVER (ORDER BY day_number) AS funded_share FROM daily
