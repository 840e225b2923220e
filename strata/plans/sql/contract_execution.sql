-- How much of each contract has been planned, invoiced and paid.
WITH line AS ({contract_wide}), invoice AS (SELECT * FROM ({settlement_wide}) WHERE invoice_status <> 'VOID'),
contract AS (
    SELECT _pt, pur_id, contract_id, min(contract_code) AS contract_code, min(supplier_id) AS supplier_id,
           min(contract_amount) AS contract_amount, sum(item_total_amount) AS planned_amount
    FROM line GROUP BY ALL
), invoiced AS (
    SELECT pur_id, contract_id, count(*) AS n, sum(invoice_amount) AS amount, sum(paid_amount) AS paid FROM invoice GROUP BY ALL
)
SELECT c.*, coalesce(n, 0) AS invoice_count, coalesce(amount, 0) AS invoiced_amount, coalesce(paid, 0) AS paid_amount,
       contract_amount - coalesce(amount, 0) AS remaining_amount,
       CASE WHEN contract_amount <> 0 THEN CAST(coalesce(amount, 0) AS DOUBLE) / CAST(contract_amount AS DOUBLE) END AS executed_fraction
FROM contract c LEFT JOIN invoiced i ON c.pur_id = i.pur_id AND c.contract_id = i.contract_id
