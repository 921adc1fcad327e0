SELECT process_date, id, count(*) AS row_count, count(DISTINCT (name, datetime, department_id, job_id)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [datetime]) > 1, 'datetime', NULL),
           if(count(DISTINCT [department_id]) > 1, 'department_id', NULL),
           if(count(DISTINCT [job_id]) > 1, 'job_id', NULL)
       ) AS differing_columns
FROM typed_hires WHERE id IS NOT NULL GROUP BY process_date, id HAVING versions > 1
