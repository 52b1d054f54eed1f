SELECT s.user_pseudo_id, make_timestamp(s.event_timestamp) AS started_at,
    make_timestamp(min(d.event_timestamp)) AS deposited_at,
    CASE WHEN deposited_at IS NOT NULL THEN 'converted' WHEN hours_ago >= 24 THEN 'abandoned' ELSE 'pending' END
        AS status
FROM ${aged_events} s
LEFT JOIN ${deposits} d ON d.user_pseudo_id = s.user_pseudo_id
    AND d.event_timestamp BETWEEN s.event_timestamp AND s.event_timestamp + 86_400_000_000
WHERE s.fintech_event_name = 'start_kyc_verification'
GROUP BY s.user_pseudo_id, s.event_timestamp, hours_ago
