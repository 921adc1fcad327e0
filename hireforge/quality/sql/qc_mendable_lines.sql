WITH proposed AS (
    SELECT this.file_name, this.landed_at, this.line_no,
           CASE
               WHEN regexp_full_match(this.line, '(?s)(("([^"\\]|\\.)*"[^,]*|[^",][^,]*)?,)*"([^"\\]|\\.)*\\?')
                   THEN 'rejoined'
               WHEN NOT contains(this.line, '"') AND len(string_split(this.line, ';')) = 5 THEN 'semicolons'
               WHEN ends_with(this.line, repeat(',', len(this.fields) - 5)) THEN 'trailing_commas'
           END AS mend,
           this.line || chr(10) || next.line AS both_lines,
           CASE mend
               WHEN 'rejoined' THEN csv_fields(both_lines)
               WHEN 'semicolons' THEN list_transform(string_split(this.line, ';'), lambda part: nullif(part, ''))
               WHEN 'trailing_commas' THEN this.fields[:5]
           END AS mended
    FROM hire_lines this
    LEFT JOIN hire_file_lines next
        ON next.file_name = this.file_name AND next.landed_at = this.landed_at AND next.line_no = this.line_no + 1
    WHERE len(this.fields) <> 5
),
records AS (
    SELECT file_name, landed_at, line_no, mend, mended[1] AS id, mended[2] AS name, mended[3] AS datetime,
           mended[4] AS department_id, mended[5] AS job_id
    FROM proposed WHERE len(mended) = 5
)
SELECT * FROM records WHERE as_id(id) IS NOT NULL
