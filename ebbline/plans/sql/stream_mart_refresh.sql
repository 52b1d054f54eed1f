-- A user is last refreshed at the midnight that ends their last active day, or at the latest event if that is sooner.
WITH due AS (
    SELECT user_pseudo_id, least(last + (86_400_000_000 - last % 86_400_000_000) % 86_400_000_000, max(last) OVER ())
        AS as_of
    FROM (SELECT user_pseudo_id, max(event_timestamp) AS last FROM flat_events GROUP BY ALL)
),
as_ofs AS (SELECT as_of FROM due)
SELECT * EXCLUDE (as_of, refreshed)
FROM (FROM ${features} SEMI JOIN due USING (user_pseudo_id, as_of) UNION ALL BY NAME FROM user_mart)
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY as_of DESC NULLS LAST) = 1
