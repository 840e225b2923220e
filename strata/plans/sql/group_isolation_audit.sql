-- Detail tables mixing groups and groups with several detail tables.
WITH win AS ({win}),
lin AS ({lineage}),
t AS (
    SELECT table_name, upper(trim(layer)) AS layer,
           CASE WHEN strpos("group", '-') > 0 THEN regexp_extract("group", '-([^-]*)$', 1) END AS gid
    FROM win
)
SELECT l.table_name AS subject, 'dwd_mixes_groups' AS rule, string_agg(DISTINCT u.gid, ',' ORDER BY u.gid) AS detail
FROM lin l JOIN t d ON d.table_name = l.table_name AND d.layer = 'DWD'
JOIN t u ON u.table_name = l.upstream AND u.gid IS NOT NULL
GROUP BY l.table_name HAVING count(DISTINCT u.gid) > 1
UNION ALL
SELECT gid, 'group_has_many_dwd', string_agg(table_name, ',' ORDER BY table_name)
FROM t WHERE layer = 'DWD' AND gid IS NOT NULL GROUP BY gid HAVING count(*) > 1
