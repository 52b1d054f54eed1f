WITH RECURSIVE steps(step, step_name) AS (
    VALUES (1, 'view_yield_rates'), (2, 'initiate_crypto_buy'), (3, 'start_kyc_verification'), (4, 'deposit_money')
),
taken AS (
    SELECT user_pseudo_id, step, event_timestamp AS time
    FROM ${aged_events} JOIN steps ON fintech_event_name = step_name
),
reached AS (
    SELECT user_pseudo_id, step, min(time) AS time, NULL::BIGINT AS delay,
        date_trunc('week', make_timestamp(min(time)))::DATE AS cohort_week
    FROM taken WHERE step = 1 GROUP BY user_pseudo_id, step
    UNION ALL
    SELECT t.user_pseudo_id, t.step, min(t.time), min(t.time - r.time), r.cohort_week
    FROM reached r
    JOIN taken t ON t.user_pseudo_id = r.user_pseudo_id AND t.step = r.step + 1 AND t.time >= r.time
    GROUP BY t.user_pseudo_id, t.step, r.cohort_week
)
SELECT cohort_week, step, step_name, count(time) AS users,
    count(time) / nullif(lag(count(time)) OVER (PARTITION BY cohort_week ORDER BY step), 0) AS step_rate,
    median(delay) / 1e6 AS median_seconds
FROM (SELECT DISTINCT cohort_week, unnest([1, 2, 3, 4]) AS step FROM reached)
JOIN steps USING (step)
LEFT JOIN reached USING (cohort_week, step)
GROUP BY cohort_week, step, step_name
