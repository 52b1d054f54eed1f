-- The second run is the standard week, merged into the mart that a run over the week a day earlier has left.
WITH first_mart AS (
    WITH flat_events AS (FROM ${flattened} WHERE table_suffix BETWEEN '20201231' AND '20210106')
    FROM ${refresh_user_mart}
),
second_mart AS (WITH user_mart AS (FROM first_mart) FROM ${shards_to_mart}),
loaded AS (SELECT user_pseudo_id AS id, count(*) AS events FROM ${flatten_events} GROUP BY ALL),
rolled_up AS (
    SELECT user_pseudo_id AS id, count(*) AS sessions, sum(total_events)::BIGINT AS events
    FROM ${shards_to_sessions} GROUP BY ALL
)
SELECT coalesce(loaded.id, user_pseudo_id) AS user_pseudo_id, ifnull(loaded.events, 0) AS flat_rows,
    ifnull(sessions, 0) AS session_rows, ifnull(rolled_up.events, 0) AS session_events,
    first_seen, last_seen, total_events, days_since_first_visit, churned
FROM loaded
JOIN rolled_up ON loaded.id IS NOT DISTINCT FROM rolled_up.id
FULL JOIN second_mart ON loaded.id = second_mart.user_pseudo_id
