SELECT event_date_parsed,
    count(*) FILTER (table_suffix IS NULL) AS events_before,
    count(table_suffix) AS events_added,
    count(DISTINCT user_pseudo_id) AS users
FROM (FROM flat_events UNION ALL BY NAME FROM ${stream_flatten_events})
GROUP BY ALL
