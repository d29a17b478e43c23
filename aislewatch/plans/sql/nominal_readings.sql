FROM {{channel_readings}} ANTI JOIN {{rows_in_fault_window}} USING (msg_id)
WHERE value IS NOT NULL
