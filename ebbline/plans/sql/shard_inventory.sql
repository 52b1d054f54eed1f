SELECT table_suffix,
    table_suffix >= '20210101' AND table_suffix <= '20210107' AS in_range,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users,
    count(*) - count(user_pseudo_id) AS anonymous_events,
    count(*) FILTER (regexp_full_match(event_date, '[0-9]{8}') AND event_date < right(table_suffix, 8))
        AS late_events,
    make_timestamp(min(event_timestamp)) AS first_event,
    make_timestamp(max(event_timestamp)) AS last_event
FROM raw_events
GROUP BY ALL
