SELECT feed, id, count(DISTINCT raw_id) AS spellings, count(*) AS row_count, min(raw_id) AS first_spelling,
       max(raw_id) AS last_spelling
FROM bronze_ids WHERE id IS NOT NULL GROUP BY feed, id HAVING spellings > 1
