WITH listings AS (
    SELECT id AS department_id, list({'day': process_date::DATE, 'name': label} ORDER BY process_date) AS entries
    FROM lookup_survivors WHERE feed = 'departments' GROUP BY id
)
SELECT department_id,
       struct_extract(coalesce(list_filter(entries, lambda entry: entry.day <= hire_date)[-1], entries[1]), 'name')
           AS department,
       year(hire_date)::INT AS hire_year, count(*) AS hires
FROM dated_hires JOIN listings USING (department_id)
WHERE hire_date IS NOT NULL
GROUP BY 1, 2, 3
