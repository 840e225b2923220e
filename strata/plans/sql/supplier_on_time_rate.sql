-- On-time delivery per supplier and arrival month on {bizdate}.
WITH ship AS ({ship_item_wide}),
s AS (
    SELECT DISTINCT _pt, supplier_id, shipments_id, arrive_time, estimated_arrive_time FROM ship
    WHERE arrive_time IS NOT NULL
)
SELECT _pt, supplier_id, CAST(date_trunc('month', arrive_time) AS DATE) AS arrive_month, count(*) AS arrived,
       count(*) FILTER (WHERE arrive_time <= estimated_arrive_time) AS on_time,
       CAST(count(*) FILTER (WHERE arrive_time <= estimated_arrive_time) AS DOUBLE) / count(*) AS on_time_rate
FROM s GROUP BY _pt, supplier_id, CAST(date_trunc('month', arrive_time) AS DATE)
