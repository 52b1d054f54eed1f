WITH RECURSIVE active AS (
    SELECT user_pseudo_id, list(DISTINCT age // 604_800_000_000) AS weeks FROM ${aged_events} GROUP BY ALL
),
user_weeks AS (
    SELECT back, least(list_min([w FOR w IN weeks IF w >= back]) - back, 4) AS silent_weeks,
        list_contains(weeks, back - 1) AS returned
    FROM (SELECT weeks, unnest(range(list_max(weeks) + 1)) AS back FROM active)
),
states AS (
    SELECT silent_weeks, coalesce(avg(returned::INT) FILTER (back > 0), 0) AS return_rate,
        count(*) FILTER (back = 0) AS users
    FROM range(5) t(silent_weeks) LEFT JOIN user_weeks USING (silent_weeks)
    GROUP BY ALL
),
projected(weeks_ahead, silent_weeks, users) AS (
    SELECT 0, silent_weeks, users::DOUBLE FROM states
    UNION ALL
    SELECT weeks_ahead + 1, target, sum(moved)
    FROM (
        SELECT weeks_ahead, unnest([0, least(silent_weeks + 1, 4)]) AS target,
            p.users * unnest([return_rate, 1 - return_rate]) AS moved
        FROM projected p JOIN states USING (silent_weeks)
        WHERE weeks_ahead < 12
    )
    GROUP BY weeks_ahead, target
)
SELECT weeks_ahead, silent_weeks::INT AS silent_weeks, return_rate, p.users AS expected_users
FROM projected p JOIN states USING (silent_weeks)
