SELECT line_id, signal_no, machine_id, date_time, value FROM {{live_values}}
