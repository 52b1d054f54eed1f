-- Every raw event with the list of its faults.
SELECT *, list_concat(
    if(event_date IS NOT NULL AND real_date IS NULL, ['bad_date'], []),
    ['repeated_' || name
        FOR name IN ['engagement_time_msec', 'ga_session_id', 'page_location', 'value']
        IF len([entry FOR entry IN event_params IF entry.key = name]) > 1]
) AS fault_list
FROM (
    SELECT *, if(
        regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001',
        try_strptime(event_date, '%Y%m%d')::DATE,
        NULL
    ) AS real_date
    FROM raw_events
)
