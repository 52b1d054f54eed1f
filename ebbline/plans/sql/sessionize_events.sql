WITH placed AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY user_pseudo_id, ga_session_id
        ORDER BY event_timestamp NULLS FIRST, page_location NULLS FIRST,
            traffic_source NULLS FIRST, traffic_medium NULLS FIRST
    ) AS opens
    FROM flat_events
)
SELECT user_pseudo_id, ga_session_id,
    make_timestamp(min(event_timestamp)) AS session_start,
    make_timestamp(max(event_timestamp)) AS session_end,
    sum(engagement_time_msec)::BIGINT AS total_engagement_ms,
    count(DISTINCT event_name) AS unique_event_types,
    count(*) AS total_events,
    max(page_location) FILTER (opens) AS landing_page,
    max(traffic_source) FILTER (opens) AS first_touch_source,
    max(traffic_medium) FILTER (opens) AS first_touch_medium,
    bool_or(fintech_event_name = 'deposit_money') AS had_deposit,
    if(count(DISTINCT page_location) = 1, total_engagement_ms < 1000, false) AS is_bounce,
    (max(event_timestamp) - min(event_timestamp)) // 1_000_000 AS session_duration_seconds
FROM placed
GROUP BY user_pseudo_id, ga_session_id
