-- Relation endpoints naming unknown tables or columns.
WITH win AS ({win}),
rel AS ({relations}),
cols AS ({columns})
SELECT table_name, position, 'unknown_target_table' AS rule, target AS reference FROM rel
WHERE target IS NULL OR target NOT IN (SELECT table_name FROM win)
UNION ALL
SELECT table_name, position, 'unknown_column', column_name FROM rel r
WHERE column_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.table_name AND c.name = r.column_name)
UNION ALL
SELECT table_name, position, 'unknown_target_column', target_column FROM rel r
WHERE target IN (SELECT table_name FROM win)
  AND (target_column IS NULL
       OR NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.target AND c.name = r.target_column))
