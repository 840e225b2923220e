-- Row counts of the five derived tables written for {bizdate}.
SELECT 'dwd_po_item_wide_df' AS table_name, DATE '{bizdate}' AS _pt, (SELECT count(*) FROM ({po_item_wide})) AS rows
UNION ALL SELECT 'dwd_ship_item_wide_df', DATE '{bizdate}', (SELECT count(*) FROM ({ship_item_wide}))
UNION ALL SELECT 'ads_purchaser_category_sales', DATE '{bizdate}', (SELECT count(*) FROM ({purchaser_category_sales}))
UNION ALL SELECT 'dws_sales_detail_report', DATE '{bizdate}', (SELECT count(*) FROM ({sales_detail_report}))
UNION ALL SELECT 'ads_order_fulfilment', DATE '{bizdate}', (SELECT count(*) FROM ({order_fulfilment}))
