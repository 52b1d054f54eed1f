WITH active AS (SELECT DISTINCT user_pseudo_id, day AS seen FROM ${dated_events}),
calendar AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active),
counts AS (
    SELECT day, count(DISTINCT user_pseudo_id) FILTER (seen = day) AS active_1d,
        count(DISTINCT user_pseudo_id) FILTER (seen > day - 7) AS active_7d,
        count(DISTINCT user_pseudo_id) AS active_28d
    FROM calendar LEFT JOIN active ON seen BETWEEN day - 27 AND day
    GROUP BY day
)
SELECT *, active_1d / nullif(active_28d, 0) AS stickiness,
    active_7d - lag(active_7d, 7) OVER (ORDER BY day) AS weekly_growth
FROM counts
