-- Hits, same-database siblings and (optionally) raw sources of derived hits per request.
WITH top AS ({vector_top_k}),
win AS ({win}),
h AS (SELECT DISTINCT request_id, table_name FROM top WHERE table_name IS NOT NULL),
p AS (
    SELECT DISTINCT request_id, array_to_string(list_slice(string_split(table_name, '_'), 1, 4), '_') AS prefix FROM h
    WHERE (starts_with(table_name, 'ods_') OR starts_with(table_name, 'src_')) AND len(string_split(table_name, '_')) >= 3
),
s AS (SELECT DISTINCT p.request_id, w.table_name FROM p JOIN win w ON starts_with(w.table_name, p.prefix)),
l AS (
    SELECT h.request_id, w2.table_name FROM h
    JOIN win w ON w.table_name = h.table_name AND upper(trim(w.layer)) IN ('DWD', 'DWM', 'DWS', 'ADS')
    JOIN win w2 ON w2.table_name = w.base_table AND upper(trim(w2.layer)) = 'ODS'
    WHERE {with_lineage}
),
c AS (
    SELECT request_id, table_name, 1 AS prio FROM h
    UNION ALL SELECT request_id, table_name, 2 FROM s
    UNION ALL SELECT request_id, table_name, 3 FROM l
)
SELECT request_id, table_name, CASE min(prio) WHEN 1 THEN 'hit' WHEN 2 THEN 'sibling' ELSE 'lineage' END AS via
FROM c GROUP BY request_id, table_name
