SELECT *, event_date_parsed AS day, date_trunc('week', event_date_parsed)::DATE AS week
FROM flat_events
WHERE user_pseudo_id IS NOT NULL AND event_date_parsed IS NOT NULL
