-- Winning metadata file per table name: good files only, greatest file path.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY file_path DESC) AS rn
    FROM meta_table WHERE columns IS NOT NULL
) WHERE rn = 1
