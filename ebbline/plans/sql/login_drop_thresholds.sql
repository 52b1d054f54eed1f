WITH signals AS (SELECT *, 'login' AS signal, event_name = 'login' AS counted FROM ${dated_events})
SELECT * EXCLUDE (signal) FROM ${drop_outcomes}
