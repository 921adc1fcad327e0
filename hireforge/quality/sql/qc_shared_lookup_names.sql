WITH entries AS (
    SELECT DISTINCT feed, id, label, trim(regexp_replace(
        translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
    ), ' ') AS folded_label
    FROM silver_lookups WHERE id IS NOT NULL AND label IS NOT NULL
)
SELECT *, count(DISTINCT id) OVER (PARTITION BY feed, folded_label) AS ids,
       count(DISTINCT label) OVER (PARTITION BY feed, folded_label) AS spellings,
       (SELECT count(*) FROM silver_hired_employees
        WHERE if(feed = 'jobs', job_id, department_id) = entries.id) AS hires
FROM entries
QUALIFY ids > 1
