WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS device, user_id AS account
    FROM flat_events WHERE user_pseudo_id IS NOT NULL AND user_id <> ''
),
reaches(origin, device) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM flat_events WHERE user_pseudo_id IS NOT NULL
    UNION
    SELECT r.origin, b.device
    FROM reaches r JOIN links a USING (device) JOIN links b USING (account)
),
clusters AS (SELECT device AS user_pseudo_id, min(origin) AS cluster_id FROM reaches GROUP BY ALL),
sizes AS (
    SELECT cluster_id, count(DISTINCT user_pseudo_id) AS devices,
        count(DISTINCT nullif(user_id, '')) AS accounts, max(event_timestamp) AS cluster_last_seen
    FROM clusters JOIN flat_events USING (user_pseudo_id)
    GROUP BY ALL
)
SELECT * FROM clusters JOIN sizes USING (cluster_id)
