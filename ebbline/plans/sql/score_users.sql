SELECT user_pseudo_id, (SELECT max(model_version) FROM model_weights) AS model_version,
    log_odds, round(score, 6) AS churn_score, risk_band
FROM ${mart_scores}
