SELECT user_pseudo_id, cluster_id, devices, last_seen, cluster_last_seen,
    (cluster_last_seen - last_seen) // 86_400_000_000 AS days_outlived
FROM ${link_devices} JOIN ${feature_snapshot} USING (user_pseudo_id)
WHERE churned = 1 AND cluster_last_seen > (SELECT max(event_timestamp) FROM flat_events) - 172_800_000_000
