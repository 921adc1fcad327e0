WITH both_layers AS (
    SELECT 'bronze' AS layer, id, name, datetime, process_date FROM typed_hires
    UNION ALL
    SELECT 'silver', id, name, datetime, NULL FROM silver_hired_employees
),
dated AS (SELECT *, as_date(datetime) AS hire_date FROM both_layers)
SELECT layer, id,
       if(if(id IS NULL, hire_date, max(hire_date) OVER (PARTITION BY id)) < DATE '2020-01-01', NULL, name) AS name,
       datetime, process_date
FROM dated
