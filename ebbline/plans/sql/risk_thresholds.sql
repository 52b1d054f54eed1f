WITH measured(feature_name, x, edges, churned) AS (
    SELECT 'total_sessions', total_sessions, [1, 2, 5, 10, 20]::DOUBLE[], churned FROM user_mart
    UNION ALL SELECT 'sessions_per_day', sessions_per_day, [0.25, 0.5, 1, 2], churned FROM user_mart
    UNION ALL
    SELECT 'avg_session_duration_seconds', avg_session_duration_seconds, [1, 10, 30, 60], churned FROM user_mart
    UNION ALL SELECT 'purchase_rate', purchase_rate, [0.1, 0.25, 0.5], churned FROM user_mart
),
banded AS (
    SELECT feature_name, churned, if(x IS NULL, -1, len([e FOR e IN edges IF e <= x]))::INT AS band,
        list_max([e FOR e IN edges IF e <= x]) AS lower_edge, list_min([e FOR e IN edges IF e > x]) AS upper_edge
    FROM measured
)
SELECT feature_name, band, lower_edge, upper_edge, count(*) AS users, sum(churned)::BIGINT AS churned_users,
    avg(churned) AS churn_rate, avg(churned) / (SELECT nullif(avg(churned), 0) FROM user_mart) AS lift
FROM banded
GROUP BY feature_name, band, lower_edge, upper_edge
