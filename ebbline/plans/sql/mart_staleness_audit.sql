SELECT user_pseudo_id,
    CASE WHEN m.user_pseudo_id IS NULL THEN 'missing'
        WHEN f.user_pseudo_id IS NULL THEN 'no_history'
        WHEN f.churned <> m.churned THEN 'stale_label'
        WHEN f.days_since_last_visit <> m.days_since_last_visit THEN 'stale_recency'
        ELSE 'agrees' END AS status,
    m.churned AS stored_churned,
    f.churned AS fresh_churned,
    f.days_since_last_visit - m.days_since_last_visit AS recency_gap_days,
    EXISTS (FROM ${aged_events} e WHERE e.user_pseudo_id = f.user_pseudo_id AND hours_ago < 24)
        AS next_refresh_fixes
FROM ${feature_snapshot} f
FULL JOIN user_mart m USING (user_pseudo_id)
