WITH days AS (SELECT max(event_timestamp) - unnest(range(7)) * 86_400_000_000 AS reach FROM flat_events),
as_ofs AS (SELECT (SELECT max(event_timestamp) FROM flat_events WHERE event_timestamp <= reach) AS as_of FROM days)
SELECT * FROM ${refreshed_mart}
