-- Top {n} categories by sales per tenant on {bizdate}.
WITH wide AS ({po_item_wide}),
s AS (
    SELECT _pt, pur_id, category_name, CAST(sum(item_total_amount) AS DECIMAL(28,2)) AS total_sales_amount
    FROM wide GROUP BY _pt, pur_id, category_name
), r AS (
    SELECT *, row_number() OVER (PARTITION BY pur_id ORDER BY total_sales_amount DESC, category_name ASC NULLS LAST) AS rank
    FROM s
)
SELECT _pt, pur_id, CAST(rank AS INTEGER) AS rank, category_name, total_sales_amount FROM r WHERE rank <= {n}
