-- The seven prepared covariates of each user of a relation `users` that the enclosing statement defines.
UNPIVOT (
    SELECT user_pseudo_id, churned,
        greatest(days_since_first_visit, 1)::DOUBLE AS timeline_tenure_days,
        ifnull(COLUMNS(['total_events', 'unique_pages_viewed', 'avg_session_duration_seconds',
            'purchase_rate', 'cart_rate', 'sessions_per_day']), 0)::DOUBLE AS "\0"
    FROM users
) ON COLUMNS(* EXCLUDE (user_pseudo_id, churned)) INTO NAME feature_name VALUE feature_value
