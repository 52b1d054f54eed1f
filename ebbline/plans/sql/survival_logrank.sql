WITH curve AS ${survival_curve},
shares AS (
    SELECT c.*, everyone.at_risk AS n, everyone.churn_events AS d, c.at_risk / everyone.at_risk AS s
    FROM curve c JOIN curve everyone USING (period)
    WHERE c.primary_country IS NOT NULL AND everyone.primary_country IS NULL
)
SELECT primary_country, sum(churn_events + censored_users)::BIGINT AS users,
    sum(churn_events)::BIGINT AS observed, sum(d * s) AS expected,
    coalesce(sum(d * s * (1 - s) * (n - d) / (n - 1)) FILTER (n > 1), 0) AS variance,
    (observed - expected) ^ 2 / nullif(variance, 0) AS chi_square, chi_square > 3.841459 AS significant
FROM shares
GROUP BY primary_country
