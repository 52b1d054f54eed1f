WITH active AS (SELECT DISTINCT user_pseudo_id, week FROM ${dated_events}),
calendar AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM active),
states AS (
    SELECT week_start, bool_or(week = week_start) AS now, bool_or(week = week_start - 7) AS last_week,
        bool_or(week < week_start) AS ever_before
    FROM calendar JOIN active ON week <= week_start
    GROUP BY week_start, user_pseudo_id
),
weeks AS (
    SELECT week_start, count(*) FILTER (now) AS active_users,
        count(*) FILTER (now AND NOT ever_before) AS new_users,
        count(*) FILTER (now AND last_week) AS retained_users,
        active_users - new_users - retained_users AS reactivated_users,
        count(*) FILTER (last_week AND NOT now) AS newly_dormant_users,
        avg((NOT now)::INT) FILTER (last_week) AS dormancy_rate
    FROM states GROUP BY week_start
)
SELECT *, dormancy_rate - lag(dormancy_rate) OVER (ORDER BY week_start) AS dormancy_rate_change FROM weeks
