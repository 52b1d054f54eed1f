SELECT * FROM ${sessionize_events}
