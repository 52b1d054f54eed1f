SELECT model_version, processed_input AS feature_name, ifnull(category, 'Numeric') AS feature_category,
    weight AS raw_log_odds, round(odds, 4) AS odds_ratio, round(100 * (odds - 1), 2) AS percentage_impact_on_churn,
    round(p::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE AS p_value,
    -- The labels for a p-value under 5%, at or above it, and missing.
    CASE WHEN p < 0.05 THEN 'Statistically Significant ✅' WHEN p >= 0.05 THEN 'Not Significant ❌'
        ELSE 'Reference Category / Intercept Baseline 📌' END AS significance_status
FROM (SELECT * RENAME (p_value AS p), exp(weight) AS odds FROM model_weights)
WHERE feature_name IS NOT NULL
