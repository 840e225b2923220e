-- Arrived and on-time shipments per supplier and arrival date.
WITH s AS (
    SELECT DISTINCT id, supplier_id, arrive_time, estimated_arrive_time FROM ship_header
    WHERE arrive_time IS NOT NULL AND is_deleted = 0
)
SELECT supplier_id, CAST(arrive_time AS DATE) AS arrive_date, count(DISTINCT id) AS arrived,
       count(DISTINCT id) FILTER (WHERE arrive_time <= estimated_arrive_time) AS on_time
FROM s GROUP BY supplier_id, CAST(arrive_time AS DATE)
