WITH commonest AS (
    SELECT fault_type AS commonest_type
    FROM injected_faults
    WHERE fault_type IS NOT NULL
    GROUP BY fault_type
    ORDER BY count(*) DESC, fault_type
    LIMIT 1
), totals AS (
    SELECT grouping(fault_type) = 1 AS is_total, fault_type, count(*) AS n_faults,
           count(DISTINCT fault_type) AS n_types,
           avg(end_time_s - start_time_s) FILTER (isfinite(start_time_s) AND isfinite(end_time_s))
               AS avg_duration_s
    FROM injected_faults
    GROUP BY ROLLUP (fault_type)
)
SELECT *, coalesce(fault_type = (FROM commonest), false) AS most_frequent
FROM totals
