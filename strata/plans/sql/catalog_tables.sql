-- Catalog table list.
WITH win AS ({win})
SELECT table_name, file_path, layer, source_db, source_table, COALESCE(logic_summary, description) AS summary,
       CASE WHEN strpos("group", '-') > 0 THEN regexp_extract("group", '^(.*)-', 1) ELSE "group" END AS group_label,
       CASE WHEN strpos("group", '-') > 0 THEN regexp_extract("group", '-([^-]*)$', 1) END AS group_id,
       CAST(len(columns) AS INTEGER) AS column_count, base_table IS NOT NULL AS has_lineage
FROM win
