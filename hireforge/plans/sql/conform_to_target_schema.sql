SELECT TRY_CAST(job_id AS INT) AS job_id, TRY_CAST(department_id AS INT) AS department_id,
       TRY_CAST(id AS INT) AS id, as_date(datetime) AS datetime
FROM typed_hires
