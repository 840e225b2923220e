-- Declared relations with their join columns.
WITH win AS ({win}),
r AS (SELECT table_name, relations, generate_subscripts(relations, 1) AS i FROM win WHERE relations IS NOT NULL),
s AS (
    SELECT table_name, i, relations[i].target AS target, relations[i].cardinality AS cardinality,
           relations[i]."on" AS o, strpos(relations[i]."on", '=') AS eq
    FROM r
), sides AS (
    SELECT *, trim(CASE WHEN eq > 0 THEN substr(o, 1, eq - 1) END) AS l,
              trim(CASE WHEN eq > 0 THEN substr(o, eq + 1) END) AS rr
    FROM s
)
SELECT table_name, CAST(i AS INTEGER) AS position, target,
       CASE WHEN strpos(l, '.') > 0 THEN regexp_extract(l, '\.([^.]*)$', 1) END AS column_name,
       CASE WHEN strpos(rr, '.') > 0 THEN regexp_extract(rr, '\.([^.]*)$', 1) END AS target_column,
       cardinality
FROM sides
