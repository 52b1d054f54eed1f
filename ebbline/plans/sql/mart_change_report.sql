WITH fresh AS ${feature_snapshot},
cells AS (
    SELECT user_pseudo_id, unnest(json_keys(to_json(f))) AS name, unnest(range(17)) AS position,
        to_json(f) AS fresh_row, to_json(m) AS stored_row
    FROM fresh f JOIN user_mart m USING (user_pseudo_id)
),
changes AS (
    SELECT user_pseudo_id, string_agg(name, ',' ORDER BY position) FILTER (
        CASE WHEN json_type(fresh_row -> name) = 'DOUBLE' AND json_type(stored_row -> name) = 'DOUBLE'
            THEN abs((fresh_row ->> name)::DOUBLE - (stored_row ->> name)::DOUBLE) > 1e-9
            ELSE (fresh_row ->> name) IS DISTINCT FROM (stored_row ->> name)
        END
    ) AS names
    FROM cells GROUP BY ALL
)
SELECT user_pseudo_id, recent_events,
    CASE WHEN fresh.user_pseudo_id IS NULL THEN 'too_new' WHEN changes.user_pseudo_id IS NULL THEN 'insert'
        ELSE 'update' END AS action,
    if(action = 'update', coalesce(names, ''), NULL) AS changed_columns
FROM (SELECT user_pseudo_id, count(*) AS recent_events FROM ${aged_events} WHERE hours_ago < 24 GROUP BY ALL)
LEFT JOIN fresh USING (user_pseudo_id)
LEFT JOIN changes USING (user_pseudo_id)
