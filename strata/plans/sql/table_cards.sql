-- One search card per catalog table.
WITH win AS ({win}),
g AS (
    SELECT table_name,
           list_transform(columns, lambda c: '| ' || COALESCE(c.name, '') || ' | ' || COALESCE(c.type, 'String') || ' | '
                                         || COALESCE(c.comment, '') || ' |') AS rows,
           logic_summary, description, layer, base_table, joins
    FROM win
)
SELECT table_name,
       concat_ws('. ',
           'Table Name: ' || table_name,
           'Table Business Comment: ' || COALESCE(logic_summary, description, '无业务描述'),
           'Data Layer: ' || layer,
           'Fields Detail:' || chr(10) || array_to_string(['| Field | Type | Comment |', '|---|---|---|'] || rows, chr(10)),
           CASE WHEN base_table IS NOT NULL THEN 'Source Table: ' || base_table END,
           CASE WHEN joins IS NOT NULL THEN 'Related Tables: ' || array_to_string(list_transform(joins, lambda j: j."table"), ', ') END
       ) AS card
FROM g
