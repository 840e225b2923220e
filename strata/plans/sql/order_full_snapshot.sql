-- Live orders at the end of {bizdate}.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM po_order WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
)
SELECT DATE '{bizdate}' AS _pt, CAST(purchaser_id AS VARCHAR) AS pur_id, id AS order_id, code,
       upper(trim(status)) AS status, CAST(COALESCE(amount, 0) AS DECIMAL(30,10)) AS amount,
       upper(trim(currency)) AS currency, create_time, modify_time
FROM s
