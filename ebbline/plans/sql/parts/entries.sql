-- Every parameter and user property, with a number that tells its event from all others.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS event_number FROM raw_events),
lists AS (
    SELECT *, 'event' AS scope, event_params AS entries FROM numbered
    UNION ALL
    SELECT *, 'user', user_properties FROM numbered
)
SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value AS string_value,
    entry.value.int_value AS int_value, entry.value.double_value AS double_value
FROM (
    SELECT event_number, table_suffix, event_timestamp, event_name, user_pseudo_id, scope,
        (generate_subscripts(entries, 1) - 1)::INT AS entry_position, unnest(entries) AS entry
    FROM lists
)
