SELECT eval_id, count(*) AS n_total, count(*) FILTER (correct) AS n_correct,
       count(error_text) AS n_errors, n_correct / n_total AS accuracy
FROM question_log JOIN {{answer_match}} USING (ask_id)
GROUP BY eval_id
