-- Catalog column list in declared order.
WITH win AS ({win}),
c AS (SELECT table_name, columns, generate_subscripts(columns, 1) AS i FROM win)
SELECT table_name, CAST(i AS INTEGER) AS ordinal, columns[i].name AS name, columns[i].type AS type,
       columns[i].comment AS comment, columns[i].nullable AS nullable, columns[i].primary_key AS primary_key
FROM c
