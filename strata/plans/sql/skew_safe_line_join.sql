-- Every extracted order line with its modifier's name.
SELECT i.id, i.modify_time, i.modifier, u.name AS modifier_name
FROM po_order_item i LEFT JOIN sys_user u ON i.modifier = u.id
