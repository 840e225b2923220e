-- Tables reachable from each root along n:1 and 1:1 relations.
WITH RECURSIVE win AS ({win}),
e AS (
    SELECT DISTINCT table_name AS src, target AS dst FROM ({relations})
    WHERE regexp_replace(cardinality, '\s+', '', 'g') IN ('n:1', '1:1') AND target IS NOT NULL
),
r(src, dst, hops) AS (
    SELECT src, dst, 1 FROM e
    UNION
    SELECT r.src, e.dst, r.hops + 1 FROM r JOIN e ON r.dst = e.src WHERE r.hops < (SELECT count(*) + 1 FROM e)
)
SELECT src AS root, dst AS table_name, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE src <> dst GROUP BY src, dst
