-- Tables whose columns are not all commented.
WITH win AS ({win}),
c AS (
    SELECT table_name, CAST(len(columns) AS INTEGER) AS columns,
           CAST(len(list_filter(columns, lambda x: x.comment IS NOT NULL AND trim(x.comment) <> '')) AS INTEGER) AS commented
    FROM win
)
SELECT table_name, columns, commented, commented / columns AS coverage FROM c WHERE columns > 0 AND commented < columns
