WITH sessions AS (
    SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS opened, max(event_timestamp) AS closed,
        bool_or(fintech_event_name = 'deposit_money') AS funded
    FROM flat_events
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT user_pseudo_id, ga_session_id, row_number() OVER w AS session_number,
    make_timestamp(opened) AS session_start, make_timestamp(closed) AS session_end,
    (opened - lag(closed) OVER w) // 1_000_000 AS gap_seconds,
    count(*) FILTER (funded) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_deposit_sessions
FROM sessions
WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY opened, ga_session_id)
