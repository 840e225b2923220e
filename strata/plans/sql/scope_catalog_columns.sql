-- Raw-layer columns of group {group} (no planned tables given).
WITH win AS ({win}),
s AS (
    SELECT * FROM win
    WHERE upper(trim(layer)) = 'ODS'
      AND (CASE WHEN "group" IS NULL OR trim(regexp_extract("group", '([^-]*)$', 1)) = '' THEN 'default'
                ELSE regexp_extract("group", '([^-]*)$', 1) END) = '{group}'
), c AS (SELECT table_name, columns, generate_subscripts(columns, 1) AS i FROM s)
SELECT table_name, CAST(i AS INTEGER) AS ordinal, columns[i].name AS name, columns[i].type AS type,
       columns[i].comment AS comment
FROM c
