-- Order-line versions whose amount differs from count x price by more than one cent.
SELECT DISTINCT id, modify_time, count, tax_included_price AS price, tax_included_amount AS amount,
       CAST(count * tax_included_price AS DECIMAL(38,8)) AS expected,
       CAST(tax_included_amount - count * tax_included_price AS DECIMAL(38,8)) AS difference
FROM po_order_item
WHERE count IS NOT NULL AND tax_included_price IS NOT NULL AND tax_included_amount IS NOT NULL
  AND abs(tax_included_amount - count * tax_included_price) > 0.01
