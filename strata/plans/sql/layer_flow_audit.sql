-- Lineage edges that break the layer rules.
WITH win AS ({win}),
lin AS ({lineage}),
e AS (
    SELECT l.table_name, upper(trim(me.layer)) AS layer, l.upstream, upper(trim(up.layer)) AS upstream_layer,
           up.table_name IS NOT NULL AS known
    FROM lin l LEFT JOIN win me ON me.table_name = l.table_name LEFT JOIN win up ON up.table_name = l.upstream
)
SELECT DISTINCT table_name, layer, upstream, upstream_layer,
       CASE WHEN NOT known THEN 'unknown_upstream'
            WHEN layer = 'DWD' AND upstream_layer <> 'ODS' THEN 'dwd_reads_non_ods'
            WHEN layer IN ('DWS', 'ADS') AND upstream_layer NOT IN ('DWD', 'DIM') THEN 'service_reads_non_dwd' END AS rule
FROM e
WHERE NOT known OR (layer = 'DWD' AND upstream_layer <> 'ODS')
   OR (layer IN ('DWS', 'ADS') AND upstream_layer NOT IN ('DWD', 'DIM'))
