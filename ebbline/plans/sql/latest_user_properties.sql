WITH winners AS (
    SELECT user_pseudo_id, event_timestamp,
        if(param_key = 'plan', string_value, NULL) AS plan,
        if(param_key = 'kyc_level', int_value, NULL) AS kyc_level,
        if(param_key = 'target_yield', double_value, NULL) AS target_yield
    FROM ${entries}
    WHERE scope = 'user' AND event_timestamp IS NOT NULL
        AND (plan IS NOT NULL OR kyc_level IS NOT NULL OR target_yield IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, param_key
        ORDER BY event_timestamp DESC, plan DESC, kyc_level DESC, target_yield DESC
    ) = 1
)
SELECT user_pseudo_id, max(plan) AS plan, max(kyc_level) AS kyc_level, max(target_yield) AS target_yield,
    make_timestamp(max(event_timestamp)) AS updated_at
FROM (SELECT DISTINCT user_pseudo_id FROM raw_events WHERE user_pseudo_id IS NOT NULL)
LEFT JOIN winners USING (user_pseudo_id)
GROUP BY ALL
