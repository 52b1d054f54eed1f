WITH paid AS (
    SELECT user_pseudo_id, usd,
        date_trunc('week', min(day) OVER (PARTITION BY user_pseudo_id))::DATE AS cohort_week,
        (day - cohort_week) // 7 AS weeks_since
    FROM ${deposits} WHERE day IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_pseudo_id) AS cohort_users,
        sum(usd) FILTER (paid.weeks_since = 0) AS opening_usd,
        unnest(range(((SELECT max(event_date_parsed) FROM flat_events) - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM paid GROUP BY cohort_week
)
SELECT cohort_week, cohorts.weeks_since, cohort_users, count(DISTINCT user_pseudo_id) AS depositors,
    depositors / cohort_users AS user_retention, coalesce(sum(usd), 0)::BIGINT AS deposit_usd,
    if(opening_usd > 0, deposit_usd / opening_usd, NULL) AS usd_retention
FROM cohorts LEFT JOIN paid USING (cohort_week, weeks_since)
GROUP BY cohort_week, cohorts.weeks_since, cohort_users, opening_usd
