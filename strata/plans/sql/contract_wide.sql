-- Lines of the contracts that live at the end of {bizdate}.
WITH live AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM ct_contract WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), line AS (
    SELECT live.*, unnest(range(1, len(items) + 1)) AS line_number, unnest(items) AS l FROM live
)
SELECT
    DATE '{bizdate}' AS _pt, CAST(purchaser_id AS VARCHAR) AS pur_id, id AS contract_id, CAST(line_number AS INTEGER) AS line_number,
    l.id AS contract_item_id, supplier_id, coalesce(code, '') AS contract_code, coalesce(name, '') AS contract_name,
    coalesce(upper(trim(status)), '') AS contract_status, CAST(coalesce(amount, 0) AS DECIMAL(30,10)) AS contract_amount,
    start_time, end_time, l.product_id AS product_id, coalesce(l.name, '') AS product_name,
    CAST(trunc(coalesce(l.count, 0)) AS BIGINT) AS quantity, CAST(coalesce(l.tax_included_price, 0) AS DECIMAL(30,10)) AS price,
    CAST(round(coalesce(l.tax_included_price, 0) * CAST(trunc(coalesce(l.count, 0)) AS DECIMAL(14,0)), 2) AS DECIMAL(18,2)) AS item_total_amount,
    create_time, modify_time
FROM line WHERE l IS NOT NULL
