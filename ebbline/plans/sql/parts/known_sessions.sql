SELECT * FROM ${sessionize_events} WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
