WITH as_ofs AS (SELECT max(event_timestamp) - unnest(range(8)) * 604_800_000_000 AS as_of FROM flat_events)
SELECT * EXCLUDE (refreshed) FROM ${features}
