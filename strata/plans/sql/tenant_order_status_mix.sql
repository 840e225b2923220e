-- Live orders and amount per tenant and status at the end of the business date.
WITH s AS ({order_full_snapshot})
SELECT _pt, pur_id, status, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
FROM s GROUP BY _pt, pur_id, status
