-- The unrounded score of each user of a relation `users` that the enclosing statement defines.
WITH model AS ${newest_model},
behaviour AS (
    SELECT user_pseudo_id, coalesce((SELECT weight FROM model WHERE processed_input IS NULL), 0)
        + coalesce(sum(feature_value * weight ORDER BY feature_name), 0) AS part
    FROM ${covariates} LEFT JOIN model ON processed_input = feature_name
    GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, last_seen, total_events, ifnull(u.primary_country, 'Unknown') AS primary_country,
    part + coalesce(model.weight, 0) AS log_odds,
    1 / (1 + exp(least(-log_odds, 700))) AS score,
    CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_band
FROM users u
JOIN behaviour USING (user_pseudo_id)
LEFT JOIN model ON processed_input = 'primary_country' AND category = ifnull(u.primary_country, 'Unknown')
