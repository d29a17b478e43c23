SELECT run_id, detector,
       count(*) FILTER (flagged AND has_fault) AS tp,
       count(*) FILTER (flagged AND NOT has_fault) AS fp,
       count(*) FILTER (NOT flagged AND has_fault) AS fn,
       count(*) FILTER (NOT flagged AND NOT has_fault) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM (
    SELECT *, unnest(['salute', 'previsione']) AS detector, unnest([detected, warned]) AS flagged
    FROM {{detection_per_robot}}
)
GROUP BY run_id, detector
