WITH flat_events AS ${stream_flatten_events}
SELECT * FROM ${sessionize_events}
