-- The weeks at risk of each user of a relation `users` that the enclosing statement defines.
SELECT user_pseudo_id, period::INT AS period,
    make_timestamp(first_seen + (period - 1) * 604_800_000_000) AS period_start,
    (period = weeks AND churned = 1)::INT AS churn_event,
    period = weeks AND churned <> 1 AS censored,
    ifnull(primary_country, 'Unknown') AS primary_country
FROM (
    SELECT *, unnest(generate_series(1, weeks)) AS period
    FROM (
        SELECT *, greatest(1, if(
            churned = 1, 1 + (last_seen - first_seen) // 604_800_000_000, (days_since_first_visit + 6) // 7
        )) AS weeks
        FROM users
    )
)
