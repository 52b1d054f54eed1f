WITH parts AS (
    SELECT user_pseudo_id, feature_name, feature_value,
        weight * (feature_value - favg(feature_value) OVER (PARTITION BY feature_name)) AS contribution
    FROM ${mart_covariates} JOIN ${newest_model} ON processed_input = feature_name
)
SELECT user_pseudo_id,
    (row_number() OVER (PARTITION BY user_pseudo_id ORDER BY contribution DESC, feature_name))::INT AS reason_rank,
    feature_name, feature_value, contribution
FROM parts JOIN ${mart_scores} USING (user_pseudo_id)
WHERE risk_band = 'high' AND contribution > 0
QUALIFY reason_rank <= 3
