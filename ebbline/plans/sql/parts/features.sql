-- Mart rows for each `as_of` of a relation `as_ofs` that the enclosing statement defines.
WITH seen AS (
    SELECT *, as_of - 172_800_000_000 AS cutoff,
        max(event_timestamp) OVER (PARTITION BY as_of, user_pseudo_id) AS last_active
    FROM flat_events JOIN (SELECT DISTINCT as_of FROM as_ofs) ON event_timestamp <= as_of
    WHERE user_pseudo_id IS NOT NULL
),
history AS (
    SELECT *, count(country) OVER (PARTITION BY as_of, user_pseudo_id, country) AS from_country
    FROM seen WHERE event_timestamp <= cutoff
)
SELECT as_of, last_active > as_of - 86_400_000_000 AS refreshed, user_pseudo_id,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    count(DISTINCT ga_session_id) AS total_sessions,
    count(*) AS total_events,
    sum(engagement_time_msec)::BIGINT AS total_engagement_ms,
    count(DISTINCT ga_session_id) FILTER (event_name = 'purchase') AS purchase_sessions,
    count(DISTINCT ga_session_id) FILTER (event_name = 'add_to_cart') AS cart_sessions,
    count(DISTINCT page_location) AS unique_pages_viewed,
    first(country ORDER BY from_country DESC, country) AS primary_country,
    (cutoff - last_seen) // 86_400_000_000 AS days_since_last_visit,
    (cutoff - first_seen) // 86_400_000_000 + 1 AS days_since_first_visit,
    if(total_sessions > 0, total_engagement_ms / 1000 / total_sessions, NULL) AS avg_session_duration_seconds,
    if(total_sessions > 0, purchase_sessions / total_sessions, NULL) AS purchase_rate,
    if(total_sessions > 0, cart_sessions / total_sessions, NULL) AS cart_rate,
    total_sessions / (1 + (last_seen - first_seen) // 86_400_000_000) AS sessions_per_day,
    (last_active = last_seen)::BIGINT AS churned
FROM history
GROUP BY as_of, cutoff, user_pseudo_id, last_active
