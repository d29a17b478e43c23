SELECT fault_id, robot_id, start_time_s, end_time_s, params.plateau_temp_c
FROM injected_faults
WHERE fault_type = 'deriva_termica'
