-- Information-schema listings as catalog column rows, all tables.
SELECT 'ods_' || table_schema || '_' || table_name AS table_name, ordinal_position AS ordinal, column_name AS name,
       upper(data_type) AS type, column_comment AS comment, is_nullable = 'YES' AS nullable,
       column_key = 'PRI' AS primary_key, column_default AS default_value
FROM schema_column
