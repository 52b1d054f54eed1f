SELECT table_suffix, event_timestamp, event_name, user_pseudo_id,
    coalesce(event_name IN ('purchase', 'deposit_money'), false) AS is_deposit,
    int_value AS deposit_amount_usd,
    try_cast(coalesce(int_value::VARCHAR, double_value::VARCHAR) AS DECIMAL(18, 2)) AS amount,
    CASE WHEN amount IS NULL THEN 'none' WHEN int_value IS NULL THEN 'double' ELSE 'int' END AS amount_slot
FROM ${entries}
WHERE scope = 'event' AND param_key = 'value'
QUALIFY count(*) OVER (PARTITION BY event_number) = 1
