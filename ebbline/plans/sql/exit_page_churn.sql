WITH users AS ${feature_snapshot},
last_pages AS (
    SELECT user_pseudo_id, first(page_location ORDER BY age, page_location DESC) AS address
    FROM ${aged_events} WHERE hours_ago >= 48 AND page_location IS NOT NULL GROUP BY ALL
)
SELECT regexp_extract(address, '^[^?#]*') AS page, count(*) AS users, sum(churned)::BIGINT AS churned_users,
    avg(churned) AS churn_rate, avg(churned) / (SELECT nullif(avg(churned), 0) FROM users) AS lift
FROM users LEFT JOIN last_pages USING (user_pseudo_id)
GROUP BY page
