-- Receipts of goods that live at the end of {bizdate}.
SELECT *, CAST(purchaser_id AS VARCHAR) AS pur_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
    FROM ship_receipt WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
) WHERE rn = 1 AND is_deleted = 0
