WITH counts AS (
    SELECT primary_country, period, count(*) AS at_risk, sum(churn_event)::BIGINT AS churn_events,
        count(*) FILTER (censored) AS censored_users, avg(churn_event) AS hazard
    FROM ${person_periods}
    GROUP BY period, ROLLUP (primary_country)
)
SELECT *, product(1 - hazard) OVER w AS survival,
    nullif(survival, 0) * sqrt(sum(churn_events / nullif(at_risk * (at_risk - churn_events), 0)) OVER w)
        AS standard_error
FROM counts
WINDOW w AS (PARTITION BY primary_country ORDER BY period)
