WITH flat_events AS ${flatten_events}
SELECT * FROM ${refresh_user_mart}
