-- Naming and schema rule violations.
WITH win AS ({win}),
c AS (SELECT table_name, layer, columns, generate_subscripts(columns, 1) AS i FROM win),
t AS (
    SELECT table_name, 0 AS ordinal, 'bad_prefix' AS rule FROM win WHERE NOT starts_with(table_name, lower(layer) || '_')
    UNION ALL SELECT table_name, 0, 'missing_load_suffix' FROM win
        WHERE layer IN ('DWD', 'DIM', 'DWS', 'ADS') AND NOT (suffix(table_name, '_df') OR suffix(table_name, '_di'))
    UNION ALL SELECT table_name, 0, 'ods_has_load_suffix' FROM win
        WHERE layer = 'ODS' AND (suffix(table_name, '_df') OR suffix(table_name, '_di'))
    UNION ALL SELECT table_name, 0, 'pt_not_first' FROM win
        WHERE layer <> 'ODS' AND COALESCE(columns[1].name = '_pt', false) = false
    UNION ALL SELECT table_name, 0, 'pur_id_not_second' FROM win
        WHERE layer <> 'ODS' AND COALESCE(columns[2].name = 'pur_id', false) = false
    UNION ALL SELECT table_name, CAST(i AS INTEGER), 'non_snake_column' FROM c
        WHERE COALESCE(regexp_full_match(columns[i].name, '[a-z_][a-z0-9_]*'), false) = false
    UNION ALL SELECT table_name, CAST(i AS INTEGER), 'bad_type' FROM c
        WHERE layer <> 'ODS'
          AND COALESCE(columns[i].type IN ('Date', 'String', 'Int32', 'Int64', 'DateTime', 'Decimal(30,10)'), false) = false
)
SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, rule FROM t
