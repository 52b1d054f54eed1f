SELECT regexp_extract(landing_page, '^[^?#]*') AS page,
    count(*) AS sessions,
    count(*) FILTER (is_bounce) AS bounces,
    count(*) FILTER (is_bounce IS NULL) AS unmeasured,
    avg(is_bounce::INT) AS bounce_rate,
    count(*) FILTER (had_deposit) / count(*) AS deposit_rate,
    median(session_duration_seconds) AS median_duration_seconds
FROM ${known_sessions}
GROUP BY ALL
