WITH newest AS (
    SELECT * EXCLUDE (process_date) FROM typed_hires
    WHERE process_date = (SELECT max(process_date) FROM bronze_hired_employees)
    QUALIFY row_number() OVER (
        PARTITION BY id, datetime ORDER BY name DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST
    ) = 1
)
SELECT newest.*, 'updated' AS action FROM newest JOIN silver_hired_employees USING (id, datetime)
UNION ALL
SELECT *, 'inserted' FROM newest ANTI JOIN silver_hired_employees USING (id, datetime)
UNION ALL
SELECT *, 'kept' FROM silver_hired_employees ANTI JOIN newest USING (id, datetime)
