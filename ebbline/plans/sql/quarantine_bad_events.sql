SELECT table_suffix, event_date, event_timestamp, event_name, user_pseudo_id,
    array_to_string(fault_list, ',') AS faults
FROM ${checked_events}
WHERE len(fault_list) > 0
