-- Order snapshot summary for every date from {first} to {last}.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)),
s AS (
    SELECT * FROM (
        SELECT days.d, o.*, row_number() OVER (PARTITION BY days.d, o.id ORDER BY o.modify_time DESC) AS rn
        FROM days JOIN po_order o ON o.modify_time < days.d + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), agg AS (
    SELECT d, count(*) AS rows, count(DISTINCT CAST(purchaser_id AS VARCHAR)) AS tenants,
           CAST(sum(COALESCE(amount, 0)) AS DECIMAL(38,10)) AS amount
    FROM s GROUP BY d
)
SELECT days.d AS _pt, COALESCE(rows, 0) AS rows, COALESCE(tenants, 0) AS tenants,
       CAST(COALESCE(amount, 0) AS DECIMAL(38,10)) AS amount
FROM days LEFT JOIN agg USING (d)
