WITH stage_runs AS (
    SELECT part.site, part.stage, part.feed, start_date, end_date
    FROM (
        SELECT *, regexp_extract(task_name, '(?s)^(?:(.*)\.)?(load_gold$|ingest|merge)(?:_([^.]*))?$',
                                 ['site', 'stage', 'feed']) AS part
        FROM run_log WHERE status = 'Success' AND end_date >= start_date
    )
),
deliveries AS (
    SELECT site, feed, end_date AS ingested_at,
           lead(min(start_date), 1, 'infinity') OVER (PARTITION BY site, feed ORDER BY end_date) AS replaced_at
    FROM stage_runs WHERE stage = 'ingest' GROUP BY site, feed, end_date
),
merged AS (
    SELECT deliveries.site, deliveries.feed, ingested_at, count(start_date) AS later_merges,
           first(end_date ORDER BY start_date, end_date) FILTER (start_date < replaced_at) AS merged_at
    FROM deliveries
    LEFT JOIN stage_runs merges ON stage = 'merge' AND merges.site = deliveries.site
        AND merges.feed = deliveries.feed AND start_date >= ingested_at
    GROUP BY ALL
)
SELECT merged.site, merged.feed, ingested_at,
       CASE WHEN merged_at IS NOT NULL THEN 'merged' WHEN later_merges > 0 THEN 'skipped' ELSE 'pending' END AS state,
       merged_at, min(loads.end_date) AS published_at,
       (epoch_us(min(loads.end_date)) - epoch_us(ingested_at)) / 1e6 AS lag_seconds
FROM merged
LEFT JOIN stage_runs loads ON loads.stage = 'load_gold' AND loads.site = merged.site AND loads.start_date >= merged_at
GROUP BY merged.site, merged.feed, ingested_at, merged_at, later_merges
