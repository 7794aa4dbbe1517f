-- Inverted-file 10 nearest items per query with the three-round centres, 4 probes.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH ok AS (SELECT vec_id, embedding AS v FROM embeddings WHERE len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))),
q AS (SELECT * FROM ok WHERE vec_id % 5 = 0), items AS (SELECT * FROM ok WHERE vec_id % 5 != 0),
c0 AS MATERIALIZED (SELECT rn - 1 AS cell, v::DOUBLE[] AS c FROM (SELECT vec_id, v, row_number() OVER (ORDER BY md5(vec_id::VARCHAR), vec_id) AS rn FROM items) WHERE rn <= 16),
a1 AS MATERIALIZED (SELECT vec_id, v, cell FROM (SELECT i.vec_id, i.v, c.cell, row_number() OVER (PARTITION BY i.vec_id ORDER BY list_reduce(list_transform(range(1, 65), lambda i: (i.v[i]::DOUBLE - c.c[i]::DOUBLE) * (i.v[i]::DOUBLE - c.c[i]::DOUBLE)), lambda s, x: s + x), c.cell) AS rn FROM items i, c0 c) WHERE rn = 1),
m1 AS MATERIALIZED (SELECT cell, list(x ORDER BY j) AS c, max(n) AS n FROM (SELECT a.cell, t.j, sum(floor(a.v[t.j]::DOUBLE * 1048576)::BIGINT)::DOUBLE / count(*) / 1048576 AS x, count(*) AS n FROM a1 a, range(1, 65) t(j) GROUP BY a.cell, t.j) GROUP BY cell),
c1 AS MATERIALIZED (SELECT p.cell, coalesce(m.c, p.c) AS c, coalesce(m.n, 0) AS members FROM c0 p LEFT JOIN m1 m ON m.cell = p.cell),
a2 AS MATERIALIZED (SELECT vec_id, v, cell FROM (SELECT i.vec_id, i.v, c.cell, row_number() OVER (PARTITION BY i.vec_id ORDER BY list_reduce(list_transform(range(1, 65), lambda i: (i.v[i]::DOUBLE - c.c[i]::DOUBLE) * (i.v[i]::DOUBLE - c.c[i]::DOUBLE)), lambda s, x: s + x), c.cell) AS rn FROM items i, c1 c) WHERE rn = 1),
m2 AS MATERIALIZED (SELECT cell, list(x ORDER BY j) AS c, max(n) AS n FROM (SELECT a.cell, t.j, sum(floor(a.v[t.j]::DOUBLE * 1048576)::BIGINT)::DOUBLE / count(*) / 1048576 AS x, count(*) AS n FROM a2 a, range(1, 65) t(j) GROUP BY a.cell, t.j) GROUP BY cell),
c2 AS MATERIALIZED (SELECT p.cell, coalesce(m.c, p.c) AS c, coalesce(m.n, 0) AS members FROM c1 p LEFT JOIN m2 m ON m.cell = p.cell),
a3 AS MATERIALIZED (SELECT vec_id, v, cell FROM (SELECT i.vec_id, i.v, c.cell, row_number() OVER (PARTITION BY i.vec_id ORDER BY list_reduce(list_transform(range(1, 65), lambda i: (i.v[i]::DOUBLE - c.c[i]::DOUBLE) * (i.v[i]::DOUBLE - c.c[i]::DOUBLE)), lambda s, x: s + x), c.cell) AS rn FROM items i, c2 c) WHERE rn = 1),
m3 AS MATERIALIZED (SELECT cell, list(x ORDER BY j) AS c, max(n) AS n FROM (SELECT a.cell, t.j, sum(floor(a.v[t.j]::DOUBLE * 1048576)::BIGINT)::DOUBLE / count(*) / 1048576 AS x, count(*) AS n FROM a3 a, range(1, 65) t(j) GROUP BY a.cell, t.j) GROUP BY cell),
c3 AS MATERIALIZED (SELECT p.cell, coalesce(m.c, p.c) AS c, coalesce(m.n, 0) AS members FROM c2 p LEFT JOIN m3 m ON m.cell = p.cell),
ic AS (SELECT vec_id, v, cell FROM (SELECT i.vec_id, i.v, c.cell, row_number() OVER (PARTITION BY i.vec_id ORDER BY list_reduce(list_transform(range(1, 65), lambda i: (i.v[i]::DOUBLE - c.c[i]::DOUBLE) * (i.v[i]::DOUBLE - c.c[i]::DOUBLE)), lambda s, x: s + x), c.cell) AS rn FROM items i, c3 c) WHERE rn = 1),
qp AS (SELECT vec_id, v, cell FROM (SELECT q.vec_id, q.v, c.cell, row_number() OVER (PARTITION BY q.vec_id ORDER BY list_reduce(list_transform(range(1, 65), lambda i: (q.v[i]::DOUBLE - c.c[i]::DOUBLE) * (q.v[i]::DOUBLE - c.c[i]::DOUBLE)), lambda s, x: s + x), c.cell) AS rn FROM q, c3 c) WHERE rn <= 4),
pairs AS (SELECT qp.vec_id AS query_id, ic.vec_id AS item_id, list_reduce(list_transform(range(1, 65), lambda i: (qp.v[i]::DOUBLE - ic.v[i]::DOUBLE) * (qp.v[i]::DOUBLE - ic.v[i]::DOUBLE)), lambda s, x: s + x) AS distance FROM qp JOIN ic ON qp.cell = ic.cell),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, item_id) - 1 AS ranking FROM pairs)
SELECT query_id, item_id, ranking::INTEGER AS ranking, distance FROM ranked WHERE ranking < 10
