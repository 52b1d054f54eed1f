WITH pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
        AS pause
    FROM flat_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1_800_000_000)
        OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_number
    FROM pauses
)
SELECT user_pseudo_id, visit_number,
    make_timestamp(min(event_timestamp)) AS visit_start,
    make_timestamp(max(event_timestamp)) AS visit_end,
    count(*) AS total_events,
    count(DISTINCT ga_session_id) AS session_ids,
    count(*) - count(ga_session_id) AS orphan_events,
    count(*) FILTER (fintech_event_name = 'deposit_money') > 0 AS had_deposit
FROM numbered
GROUP BY ALL
