SELECT coalesce(primary_country, 'Unknown') AS primary_country, coalesce(risk_band, 'unscored') AS risk_band,
    count(DISTINCT user_pseudo_id) AS depositors,
    sum(usd)::BIGINT AS recent_usd,
    round(sum(usd * score), 2) AS usd_at_risk
FROM ${deposits} LEFT JOIN ${mart_scores} USING (user_pseudo_id)
WHERE event_timestamp > (SELECT max(event_timestamp) FROM flat_events) - 672 * 3_600_000_000
GROUP BY ALL
