WITH pending AS (
    SELECT * EXCLUDE (process_date) FROM batch_survivors
    WHERE process_date > (
        SELECT coalesce(max(start_date), '-infinity') FROM run_log
        WHERE task_name = 'merge_hired_employees' AND status = 'Success'
    )
    QUALIFY id IS NULL OR process_date = max(process_date) OVER (PARTITION BY id)
)
SELECT pending.* FROM pending LEFT JOIN silver_hired_employees USING (id)
UNION ALL
SELECT * FROM silver_hired_employees ANTI JOIN pending USING (id)
