-- The order-line extract in warehouse types.
SELECT id, order_id, CAST(purchaser_id AS BIGINT) AS purchaser_id, CAST(supplier_id AS BIGINT) AS supplier_id,
       CAST(product_id AS BIGINT) AS product_id, item_code, CAST(serial_code AS BIGINT) AS serial_code, status,
       CAST(count AS DECIMAL(30,10)) AS count, CAST(cancel_count AS DECIMAL(30,10)) AS cancel_count,
       CAST(tax_included_price AS DECIMAL(30,10)) AS tax_included_price,
       CAST(tax_excluded_price AS DECIMAL(30,10)) AS tax_excluded_price,
       CAST(tax_included_amount AS DECIMAL(30,10)) AS tax_included_amount,
       CAST(tax_point AS DECIMAL(30,10)) AS tax_point, currency,
       CAST(send_status AS BIGINT) AS send_status, CAST(receive_status AS BIGINT) AS receive_status,
       CAST(creator AS BIGINT) AS creator, CAST(modifier AS BIGINT) AS modifier,
       date_trunc('second', create_time) AS create_time, date_trunc('second', modify_time) AS modify_time,
       CAST(is_deleted AS BIGINT) AS is_deleted, remark, pt
FROM po_order_item
