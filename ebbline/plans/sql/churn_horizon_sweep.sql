WITH spans AS (
    SELECT max(hours_ago) AS oldest, min(hours_ago) AS newest, max(pause) / 3_600_000_000 AS longest_pause
    FROM (SELECT *, age - lag(age) OVER (PARTITION BY user_pseudo_id ORDER BY age) AS pause FROM ${aged_events})
    GROUP BY user_pseudo_id
)
SELECT horizon_hours,
    count(oldest) AS users,
    count(*) FILTER (newest >= horizon_hours) AS churned_users,
    churned_users / nullif(users, 0) AS churn_rate,
    count(*) FILTER (newest < 24) AS refreshed_users,
    count(*) FILTER (newest < 24 AND newest >= horizon_hours) AS refreshed_churned,
    count(*) FILTER (longest_pause > horizon_hours) AS returned_users
FROM unnest([12, 24, 48, 168, 336]) horizons(horizon_hours)
LEFT JOIN spans ON oldest >= horizon_hours
GROUP BY horizon_hours
