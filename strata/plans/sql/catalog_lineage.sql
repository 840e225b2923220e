-- Lineage edges of derived tables.
WITH win AS ({win}),
j AS (SELECT table_name, joins, generate_subscripts(joins, 1) AS i FROM win WHERE joins IS NOT NULL)
SELECT table_name, base_table AS upstream, 'base' AS kind, 0 AS position FROM win WHERE base_table IS NOT NULL
UNION ALL
SELECT table_name, joins[i]."table", 'join', CAST(i AS INTEGER) FROM j
