-- Each depositor's days from their first deposit on, with the deposits of that day and the two weeks to it.
WITH paid AS (FROM ${deposits} WHERE day IS NOT NULL),
calendar AS (
    SELECT user_pseudo_id, min(day) AS first_day,
        unnest(generate_series(min(day), (SELECT max(event_date_parsed) FROM flat_events), INTERVAL 1 DAY))::DATE
            AS day
    FROM paid GROUP BY user_pseudo_id
)
SELECT c.*,
    count(*) FILTER (p.day = c.day) AS deposits,
    coalesce(sum(usd) FILTER (p.day = c.day), 0)::BIGINT AS deposit_usd,
    count(*) FILTER (p.day > c.day - 7) AS week_deposits,
    coalesce(sum(usd) FILTER (p.day > c.day - 7), 0) AS week_usd,
    coalesce(sum(usd) FILTER (p.day <= c.day - 7), 0) AS prior_usd
FROM calendar c
LEFT JOIN paid p ON p.user_pseudo_id = c.user_pseudo_id AND p.day BETWEEN c.day - 13 AND c.day
GROUP BY ALL
