WITH as_ofs AS (SELECT max(event_timestamp) AS as_of FROM flat_events)
SELECT * EXCLUDE (as_of, refreshed) FROM ${features}
