WITH users AS ${feature_snapshot},
acquired AS (
    SELECT user_pseudo_id,
        ifnull(first(traffic_medium ORDER BY event_timestamp, traffic_medium NULLS FIRST), 'Unknown') AS segment,
        coalesce(sum(deposit_amount_usd) FILTER (fintech_event_name = 'deposit_money' AND hours_ago >= 48), 0) AS usd
    FROM ${aged_events} GROUP BY ALL
),
weeks AS (
    SELECT segment, period, count(*) AS at_risk, sum(usd) AS usd,
        product(1 - avg(churn_event))
            OVER (PARTITION BY segment ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS staying
    FROM ${periods} JOIN acquired USING (user_pseudo_id)
    GROUP BY segment, period
)
SELECT segment, max(at_risk) AS users, sum(at_risk)::BIGINT AS weeks_at_risk,
    (sum(usd) FILTER (period = 1))::BIGINT AS deposit_usd, deposit_usd / weeks_at_risk AS usd_per_week,
    sum(coalesce(staying, 1)) AS expected_weeks, usd_per_week * expected_weeks AS lifetime_value_usd
FROM weeks
GROUP BY segment
