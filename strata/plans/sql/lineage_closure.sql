-- Upstream closure with shortest hop counts.
WITH RECURSIVE win AS ({win}),
e AS (SELECT DISTINCT table_name AS src, upstream AS dst FROM ({lineage}) WHERE upstream IS NOT NULL),
r(src, dst, hops) AS (
    SELECT src, dst, 1 FROM e
    UNION
    SELECT r.src, e.dst, r.hops + 1 FROM r JOIN e ON r.dst = e.src WHERE r.hops < (SELECT count(*) + 1 FROM e)
)
SELECT src AS table_name, dst AS upstream, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY src, dst
