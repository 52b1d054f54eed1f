SELECT user_pseudo_id, day, week_usd / 7 AS usd_velocity, prior_usd / 7 AS prior_usd_velocity,
    usd_velocity - prior_usd_velocity AS velocity_change,
    count(*) FILTER (week_usd < prior_usd) OVER (PARTITION BY user_pseudo_id, run ORDER BY day) AS slowing_days
FROM (
    SELECT *, count(*) FILTER (week_usd >= prior_usd) OVER (PARTITION BY user_pseudo_id ORDER BY day) AS run
    FROM ${depositor_days}
    WHERE day >= first_day + 7
)
