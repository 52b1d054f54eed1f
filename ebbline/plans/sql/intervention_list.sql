SELECT primary_country,
    (row_number() OVER (PARTITION BY primary_country ORDER BY deposit_usd * score DESC, user_pseudo_id))::INT
        AS contact_rank,
    user_pseudo_id, risk_band, recent_logins, prior_logins, deposit_usd,
    round(deposit_usd * score, 2) AS usd_at_risk
FROM ${mart_scores}
JOIN ${login_frequency_drop} USING (user_pseudo_id)
JOIN (SELECT user_pseudo_id, sum(usd)::BIGINT AS deposit_usd FROM ${deposits} GROUP BY ALL) USING (user_pseudo_id)
WHERE recent_logins < prior_logins AND deposit_usd > 0
QUALIFY contact_rank <= 100
