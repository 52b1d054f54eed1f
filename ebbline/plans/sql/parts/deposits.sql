-- The deposits of known users.
SELECT *, event_date_parsed AS day, coalesce(deposit_amount_usd, 0) AS usd
FROM flat_events
WHERE fintech_event_name = 'deposit_money' AND user_pseudo_id IS NOT NULL
