SELECT user_pseudo_id, silent_since, silent_since + INTERVAL 48 HOUR AS alert_at,
    lead(silent_since) OVER (PARTITION BY user_pseudo_id ORDER BY silent_since) AS returned_at
FROM (SELECT DISTINCT user_pseudo_id, make_timestamp(event_timestamp) AS silent_since, hours_ago FROM ${aged_events})
QUALIFY hours_ago >= 48 AND (returned_at IS NULL OR returned_at > alert_at)
