-- The three verdicts, without the clock time that a run adds.
WITH totals AS (
    SELECT place, short,
           (SELECT count(*) FROM (SELECT DISTINCT feed, raw_id FROM bronze_ids) WHERE feed = listed) AS bronze_rows,
           (SELECT count(*) FROM silver_ids WHERE feed = listed) AS silver_rows,
           (SELECT count(*) FROM (SELECT feed FROM silver_ids GROUP BY feed, id HAVING count(*) > 1)
            WHERE feed = listed) AS repeated
    FROM (VALUES (1, 'jobs', 'job'), (2, 'departments', 'dep'), (3, 'hired_employees', 'hir')) t(place, listed, short)
)
SELECT 'Duplicates of records in Silver' AS name_of_test, 'All silver tables' AS tested_tables,
       '{' || string_agg(printf('''%s_count'': %d', short, repeated), ', ' ORDER BY place) || '}' AS results,
       if(max(repeated) = 0, 'True', 'False') AS conclusion
FROM totals
UNION ALL
SELECT 'Counts of records between Bronze and Silver', 'All bronze and silver tables',
       '{' || string_agg(
           printf('''brz_%s_count'': %d, ''sil_%s_count'': %d', short, bronze_rows, short, silver_rows),
           ', ' ORDER BY place
       ) || '}',
       if(bool_and(bronze_rows = silver_rows), 'True', 'False')
FROM totals
UNION ALL
SELECT 'Analyze if the transformation works in Silver', 'All bronze and silver tables',
       '{' || string_agg(
           printf('''%s_%s'': {''bronze'': %d, ''silver'': %d}',
                  CASE feed WHEN 'jobs' THEN 'jobs' WHEN 'departments' THEN 'department' ELSE 'hire' END,
                  column_name, bronze_nulls, silver_nulls),
           ', ' ORDER BY place
       ) || '}',
       if(bool_and(bronze_nulls = silver_nulls), 'True', 'False')
FROM null_counts
