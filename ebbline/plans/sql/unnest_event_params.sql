SELECT * EXCLUDE (event_number) FROM ${entries}
UNION ALL BY NAME
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id
FROM raw_events
WHERE coalesce(len(event_params), 0) + coalesce(len(user_properties), 0) = 0
