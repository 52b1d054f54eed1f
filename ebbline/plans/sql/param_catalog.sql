SELECT scope, event_name, param_key,
    count(*) AS entries,
    count(DISTINCT event_number) AS events,
    count(DISTINCT event_number) FILTER (times > 1) AS repeating_events,
    count(string_value) AS string_entries,
    count(int_value) AS int_entries,
    count(double_value) AS double_entries,
    count(*) FILTER (string_value IS NULL AND int_value IS NULL AND double_value IS NULL) AS empty_entries,
    count(DISTINCT event_number)
        / (SELECT count(*) FROM raw_events r WHERE r.event_name IS NOT DISTINCT FROM e.event_name) AS coverage
FROM (SELECT *, count(*) OVER (PARTITION BY event_number, scope, param_key) AS times FROM ${entries}) e
WHERE param_key IS NOT NULL
GROUP BY scope, event_name, param_key
