WITH differing AS (
    SELECT stored, survivor FROM silver_hired_employees stored JOIN newest_survivors survivor ON stored.id = survivor.id
    WHERE stored IS DISTINCT FROM survivor
)
SELECT 'insert' AS change, * FROM newest_survivors ANTI JOIN silver_hired_employees USING (id)
UNION ALL SELECT 'before', unnest(stored) FROM differing
UNION ALL SELECT 'after', unnest(survivor) FROM differing
