WITH files AS (
    SELECT file_name, landed_at, count(*) AS line_count, list(line ORDER BY line_no) AS content,
           count(*) FILTER (regexp_matches(line, '[^[:cntrl:] ]')) AS records
    FROM hire_file_lines GROUP BY 1, 2
)
SELECT file_name, landed_at, line_count, row_number() OVER copies = 1 AS loaded,
       first_value(file_name) OVER copies AS original_name, first_value(landed_at) OVER copies AS original_landed_at,
       if(row_number() OVER copies = 1, records, 0) AS rows_appended
FROM files
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_name)
