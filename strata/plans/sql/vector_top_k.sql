-- Exact k nearest catalog vectors per search entity, by brute force.
WITH q AS (SELECT DISTINCT request_id, entity, embedding FROM search_request WHERE embedding IS NOT NULL),
c AS (SELECT id AS vector_id, json_extract_string(metadata_json, '$.table_name') AS table_name, embedding FROM meta_vector),
d AS (
    SELECT q.request_id, q.entity, c.vector_id, c.table_name,
           sqrt(list_sum(list_transform(range(1, len(q.embedding) + 1),
                lambda i: (CAST(q.embedding[i] AS DOUBLE) - CAST(c.embedding[i] AS DOUBLE)) ** 2))) AS distance
    FROM q CROSS JOIN c
), r AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, entity ORDER BY distance, vector_id) AS rank FROM d
)
SELECT request_id, entity, CAST(rank AS INTEGER) AS rank, vector_id, table_name, distance FROM r WHERE rank <= {k}
