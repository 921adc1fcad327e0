WITH RECURSIVE signatures AS (
    SELECT DISTINCT id, datetime, trim(regexp_replace(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
    ), ' ') AS folded
    FROM typed_hires WHERE id IS NOT NULL AND datetime IS NOT NULL AND folded <> ''
),
stars AS (SELECT id, min(id) OVER (PARTITION BY folded, datetime) AS hub FROM signatures QUALIFY id <> hub),
links (id, neighbour) AS (SELECT id, hub FROM stars UNION SELECT hub, id FROM stars),
reached (id, origin) AS (
    SELECT id, id FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
