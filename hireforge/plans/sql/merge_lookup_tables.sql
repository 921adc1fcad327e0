WITH newest AS (
    SELECT feed, id, label FROM lookup_survivors QUALIFY process_date = max(process_date) OVER (PARTITION BY feed)
)
SELECT newest.* FROM newest LEFT JOIN silver_lookups USING (feed, id)
UNION ALL
SELECT * FROM silver_lookups ANTI JOIN newest USING (feed, id)
