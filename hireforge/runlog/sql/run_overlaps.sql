WITH spans AS (SELECT DISTINCT task_name, start_date, end_date FROM run_log WHERE end_date > start_date)
SELECT run.task_name, run.start_date, run.end_date, count(*) AS overlapping_runs,
       min(greatest(run.start_date, other.start_date)) AS first_overlap_at
FROM spans run JOIN spans other
  ON run.task_name = other.task_name AND run.start_date < other.end_date AND other.start_date < run.end_date
WHERE run.start_date <> other.start_date OR run.end_date <> other.end_date
GROUP BY 1, 2, 3
