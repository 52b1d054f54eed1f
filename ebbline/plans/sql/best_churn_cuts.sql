WITH cuts AS (
    SELECT DISTINCT feature_name, feature_value AS cut_value,
        sum(churned) OVER below AS gone_below, sum(1 - churned) OVER below AS kept_below,
        sum(churned) OVER feature AS gone, sum(1 - churned) OVER feature AS kept
    FROM ${mart_covariates}
    WINDOW feature AS (PARTITION BY feature_name), below AS (PARTITION BY feature_name ORDER BY feature_value)
)
SELECT feature_name, cut_value, abs(gone_below / gone - kept_below / kept) AS separation,
    (gone_below + kept_below)::BIGINT AS users_below, (gone + kept - users_below)::BIGINT AS users_above,
    gone_below / users_below AS churn_rate_below, (gone - gone_below) / users_above AS churn_rate_above
FROM cuts
WHERE users_above > 0 AND gone > 0 AND kept > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY feature_name ORDER BY abs(gone_below * kept - kept_below * gone) DESC, cut_value
)
