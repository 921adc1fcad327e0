-- Views that several statements build on. A statement pays only for those that it uses.
WITH

-- Bronze hires with typed ids, and the row that stands for each id in each batch.
typed_hires AS (
    SELECT as_id(id) AS id, name, datetime, as_id(department_id) AS department_id, as_id(job_id) AS job_id,
           process_date
    FROM bronze_hired_employees
),
batch_survivors AS (
    SELECT * FROM typed_hires
    QUALIFY row_number() OVER (
        PARTITION BY process_date, id
        ORDER BY name DESC NULLS LAST, datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST
    ) = 1
),
newest_survivors AS (
    SELECT * EXCLUDE (process_date) FROM batch_survivors
    WHERE process_date = (SELECT max(process_date) FROM bronze_hired_employees)
),
replayed_hires AS (
    SELECT * FROM batch_survivors
    QUALIFY id IS NULL OR process_date = max(process_date) OVER (PARTITION BY id)
),

-- Silver hires after the newest batch is merged.
merged_hires AS (
    SELECT new.* FROM newest_survivors new LEFT JOIN silver_hired_employees USING (id)
    UNION ALL
    SELECT * FROM silver_hired_employees ANTI JOIN newest_survivors USING (id)
),

-- Both lookups in one shape, and the ids of all three feeds.
lookup_survivors AS (
    SELECT 'departments' AS feed, as_id(id) AS id, max(department) AS label, process_date
    FROM bronze_departments GROUP BY 2, 4
    UNION ALL
    SELECT 'jobs', as_id(id), max(jobs), process_date FROM bronze_jobs GROUP BY 2, 4
),
silver_lookups AS (
    SELECT 'departments' AS feed, id, department AS label FROM silver_departments
    UNION ALL
    SELECT 'jobs', id, jobs FROM silver_jobs
),
feeds AS (SELECT unnest(['hired_employees', 'departments', 'jobs']) AS feed),
bronze_ids AS (
    SELECT feed, raw_id, as_id(raw_id) AS id, process_date
    FROM (
        SELECT 'hired_employees' AS feed, id AS raw_id, process_date FROM bronze_hired_employees
        UNION ALL SELECT 'departments', id, process_date FROM bronze_departments
        UNION ALL SELECT 'jobs', id, process_date FROM bronze_jobs
    )
),
silver_ids AS (
    SELECT 'hired_employees' AS feed, id FROM silver_hired_employees
    UNION ALL SELECT feed, id FROM silver_lookups
),

-- The two marts.
dated_hires AS (SELECT *, as_date(datetime) AS hire_date FROM silver_hired_employees),
named_hires AS (
    SELECT department, jobs, hire_date
    FROM dated_hires hire
    JOIN silver_departments ON silver_departments.id = hire.department_id
    JOIN silver_jobs ON silver_jobs.id = hire.job_id
),
yearly_quarter_mart AS (
    SELECT year(hire_date)::INT AS hire_year, department, jobs,
           count(*) FILTER (quarter(hire_date) = 1) AS Q1, count(*) FILTER (quarter(hire_date) = 2) AS Q2,
           count(*) FILTER (quarter(hire_date) = 3) AS Q3, count(*) FILTER (quarter(hire_date) = 4) AS Q4
    FROM named_hires WHERE hire_date IS NOT NULL GROUP BY ALL
),
quarter_mart AS (SELECT * EXCLUDE (hire_year) FROM yearly_quarter_mart WHERE hire_year = 2021),
department_sizes AS (
    SELECT year(hire_date)::INT AS hire_year, department_id, count(*) AS size
    FROM dated_hires WHERE job_id IS NOT NULL AND hire_date IS NOT NULL GROUP BY ALL
),
above_mean_mart AS (
    SELECT silver_departments.id, department, count(*) AS hired
    FROM silver_hired_employees JOIN silver_departments ON silver_departments.id = department_id
    WHERE job_id IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) > (SELECT avg(size) FROM department_sizes WHERE hire_year = 2021)
),

-- Null counts of both layers, with bronze reduced to the last record of each raw id.
last_raw_hires AS (
    SELECT * FROM bronze_hired_employees
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY process_date DESC, name DESC NULLS LAST, datetime DESC NULLS LAST,
                 department_id DESC NULLS LAST, job_id DESC NULLS LAST
    ) = 1
),
last_raw_departments AS (
    SELECT * FROM bronze_departments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY process_date DESC, department DESC NULLS LAST) = 1
),
last_raw_jobs AS (
    SELECT * FROM bronze_jobs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY process_date DESC, jobs DESC NULLS LAST) = 1
),
null_counts (place, feed, column_name, bronze_nulls, silver_nulls) AS (VALUES
    (1, 'jobs', 'id',
     (SELECT count(*) - count(id) FROM last_raw_jobs), (SELECT count(*) - count(id) FROM silver_jobs)),
    (2, 'jobs', 'jobs',
     (SELECT count(*) - count(jobs) FROM last_raw_jobs), (SELECT count(*) - count(jobs) FROM silver_jobs)),
    (3, 'departments', 'id',
     (SELECT count(*) - count(id) FROM last_raw_departments), (SELECT count(*) - count(id) FROM silver_departments)),
    (4, 'departments', 'department',
     (SELECT count(*) - count(department) FROM last_raw_departments),
     (SELECT count(*) - count(department) FROM silver_departments)),
    (5, 'hired_employees', 'id',
     (SELECT count(*) - count(id) FROM last_raw_hires), (SELECT count(*) - count(id) FROM silver_hired_employees)),
    (6, 'hired_employees', 'name',
     (SELECT count(*) - count(name) FROM last_raw_hires), (SELECT count(*) - count(name) FROM silver_hired_employees)),
    (7, 'hired_employees', 'datetime',
     (SELECT count(*) - count(datetime) FROM last_raw_hires),
     (SELECT count(*) - count(datetime) FROM silver_hired_employees)),
    (8, 'hired_employees', 'department_id',
     (SELECT count(*) - count(department_id) FROM last_raw_hires),
     (SELECT count(*) - count(department_id) FROM silver_hired_employees)),
    (9, 'hired_employees', 'job_id',
     (SELECT count(*) - count(job_id) FROM last_raw_hires),
     (SELECT count(*) - count(job_id) FROM silver_hired_employees))
),

-- The non-blank lines of the waiting hire files, and their records.
hire_lines AS (
    SELECT *, csv_fields(line) AS fields FROM hire_file_lines WHERE regexp_matches(line, '[^[:cntrl:] ]')
),
hire_records AS (
    SELECT fields[1] AS id, fields[2] AS name, fields[3] AS datetime, fields[4] AS department_id,
           fields[5] AS job_id, file_name, landed_at AS process_date
    FROM hire_lines
),

-- Silver hires after those files are merged, one delivery after another.
delivered_survivors AS (
    SELECT * EXCLUDE (process_date)
    FROM (
        SELECT as_id(id) AS id, name, datetime, as_id(department_id) AS department_id, as_id(job_id) AS job_id,
               process_date
        FROM hire_records
    )
    QUALIFY row_number() OVER (
        PARTITION BY id, CASE WHEN id IS NULL THEN process_date END
        ORDER BY process_date DESC, name DESC NULLS LAST, datetime DESC NULLS LAST,
                 department_id DESC NULLS LAST, job_id DESC NULLS LAST
    ) = 1
),
hires_after_deliveries AS (
    SELECT new.* FROM delivered_survivors new LEFT JOIN silver_hired_employees USING (id)
    UNION ALL
    SELECT * FROM silver_hired_employees ANTI JOIN delivered_survivors USING (id)
),

-- Each run once.
runs AS (
    SELECT DISTINCT *, status = 'ERROR' AS failed, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS seconds
    FROM run_log
)
