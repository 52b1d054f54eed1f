-- The timed events of known users, with the time and the hours that lie between them and the latest event.
SELECT *, latest - event_timestamp AS age, age / 3_600_000_000 AS hours_ago
FROM (SELECT *, max(event_timestamp) OVER () AS latest FROM flat_events)
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
