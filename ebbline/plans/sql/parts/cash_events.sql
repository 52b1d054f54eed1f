SELECT *, fintech_event_name = 'deposit_money' AS incoming
FROM flat_events
WHERE fintech_event_name IN ('deposit_money', 'withdraw_money', 'refund')
