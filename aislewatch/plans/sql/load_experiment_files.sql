WITH entries AS (
    SELECT file_id, document ->> 'experiment_id' AS experiment_id, list_name,
           entry.key::INT AS list_pos, entry.value AS item, entry.value ->> 'robot_id' AS robot_id
    FROM {{config_documents}}, (VALUES ('fleet'), ('tasks'), ('fault_schedule')) AS lists(list_name),
         json_each(document -> list_name) AS entry
    WHERE kind = 'experiment' AND json_type(document -> list_name) = 'ARRAY'
), plans AS (
    SELECT file_id, robot_id, arg_min(item, list_pos) FILTER (list_name = 'tasks') AS task,
           count(*) FILTER (list_name = 'fault_schedule') AS n_faults
    FROM entries
    GROUP BY ALL
)
SELECT file_id, list_pos, experiment_id, robot_id, item ->> 'model' AS model,
       item ->> 'start_node' AS start_node, (task ->> 'start_time_s')::DOUBLE AS start_time_s,
       (task -> 'goal_sequence')::VARCHAR[] AS goal_sequence, coalesce(n_faults, 0) AS n_faults
FROM entries LEFT JOIN plans USING (file_id, robot_id)
WHERE list_name = 'fleet'
