-- A snapshot taken a horizon after the last event holds all events; tenure then ends at each user's own last.
WITH as_ofs AS (SELECT max(event_timestamp) + 172_800_000_000 AS as_of FROM flat_events),
users AS (
    SELECT * REPLACE ((last_seen - first_seen) // 86_400_000_000 + 1 AS days_since_first_visit) FROM ${features}
)
SELECT user_pseudo_id, last_seen, total_events, log_odds, round(score, 6) AS churn_score, risk_band
FROM ${scores}
