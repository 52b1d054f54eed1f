WITH stored AS ${mart_covariates},
fresh AS (WITH users AS ${feature_snapshot} FROM ${covariates}),
deciles AS (
    SELECT feature_name, [sorted[ceil(j * len(sorted) / 10)::BIGINT] FOR j IN range(1, 10)] AS edges
    FROM (SELECT feature_name, list(feature_value ORDER BY feature_value) AS sorted FROM stored GROUP BY ALL)
),
banded AS (
    SELECT *, len([edge FOR edge IN coalesce(edges, []) IF edge < feature_value]) AS band
    FROM (SELECT *, true AS is_stored FROM stored UNION ALL SELECT *, false FROM fresh)
    LEFT JOIN deciles USING (feature_name)
),
shares AS (
    SELECT feature_name,
        (count(*) FILTER (is_stored) + 0.5) / ((SELECT count(*) / 7 FROM stored) + 5) AS was,
        (count(*) FILTER (NOT is_stored) + 0.5) / ((SELECT count(*) / 7 FROM fresh) + 5) AS now
    FROM (
        SELECT feature_name, unnest(range(10)) AS band
        FROM unnest(['timeline_tenure_days', 'total_events', 'unique_pages_viewed',
            'avg_session_duration_seconds', 'purchase_rate', 'cart_rate', 'sessions_per_day']) t(feature_name)
    )
    LEFT JOIN banded USING (feature_name, band)
    GROUP BY feature_name, band
)
SELECT feature_name,
    (SELECT avg(feature_value) FROM stored WHERE stored.feature_name = shares.feature_name) AS stored_mean,
    (SELECT avg(feature_value) FROM fresh WHERE fresh.feature_name = shares.feature_name) AS fresh_mean,
    sum((now - was) * ln(now / was)) AS stability_index
FROM shares
GROUP BY feature_name
