-- Exact 10 nearest items of every query of the embedding set.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH ok AS (SELECT vec_id, embedding AS v FROM embeddings WHERE len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))),
q AS (SELECT * FROM ok WHERE vec_id % 5 = 0), items AS (SELECT * FROM ok WHERE vec_id % 5 != 0),
pairs AS (SELECT q.vec_id AS query_id, i.vec_id AS item_id, list_reduce(list_transform(range(1, 65), lambda i: (q.v[i]::DOUBLE - i.v[i]::DOUBLE) * (q.v[i]::DOUBLE - i.v[i]::DOUBLE)), lambda s, x: s + x) AS distance FROM q, items i),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, item_id) - 1 AS ranking FROM pairs)
SELECT query_id, item_id, ranking::INTEGER AS ranking, distance FROM ranked WHERE ranking < 10
