SELECT min(table_suffix) AS table_suffix, event_date, event_timestamp, event_name, user_pseudo_id, user_id,
    count(*) AS copies, count(DISTINCT table_suffix) AS shards
FROM raw_events
GROUP BY event_date, event_timestamp, event_name, user_pseudo_id, user_id,
    event_params, user_properties, traffic_source, geo
