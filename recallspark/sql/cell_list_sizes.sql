-- Rows, distinct clubs and share of every supplied cell's inverted list.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH clubs AS (SELECT row_number() OVER () AS cid, clubid, [v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, v29, v30, v31, v32, v33, v34, v35, v36, v37, v38, v39, v40, v41, v42, v43, v44, v45, v46, v47, v48, v49, v50, v51, v52, v53, v54, v55, v56, v57, v58, v59, v60, v61, v62, v63, v64] AS v FROM club_vectors WHERE coalesce(isfinite(v01), false) AND coalesce(isfinite(v02), false) AND coalesce(isfinite(v03), false) AND coalesce(isfinite(v04), false) AND coalesce(isfinite(v05), false) AND coalesce(isfinite(v06), false) AND coalesce(isfinite(v07), false) AND coalesce(isfinite(v08), false) AND coalesce(isfinite(v09), false) AND coalesce(isfinite(v10), false) AND coalesce(isfinite(v11), false) AND coalesce(isfinite(v12), false) AND coalesce(isfinite(v13), false) AND coalesce(isfinite(v14), false) AND coalesce(isfinite(v15), false) AND coalesce(isfinite(v16), false) AND coalesce(isfinite(v17), false) AND coalesce(isfinite(v18), false) AND coalesce(isfinite(v19), false) AND coalesce(isfinite(v20), false) AND coalesce(isfinite(v21), false) AND coalesce(isfinite(v22), false) AND coalesce(isfinite(v23), false) AND coalesce(isfinite(v24), false) AND coalesce(isfinite(v25), false) AND coalesce(isfinite(v26), false) AND coalesce(isfinite(v27), false) AND coalesce(isfinite(v28), false) AND coalesce(isfinite(v29), false) AND coalesce(isfinite(v30), false) AND coalesce(isfinite(v31), false) AND coalesce(isfinite(v32), false) AND coalesce(isfinite(v33), false) AND coalesce(isfinite(v34), false) AND coalesce(isfinite(v35), false) AND coalesce(isfinite(v36), false) AND coalesce(isfinite(v37), false) AND coalesce(isfinite(v38), false) AND coalesce(isfinite(v39), false) AND coalesce(isfinite(v40), false) AND coalesce(isfinite(v41), false) AND coalesce(isfinite(v42), false) AND coalesce(isfinite(v43), false) AND coalesce(isfinite(v44), false) AND coalesce(isfinite(v45), false) AND coalesce(isfinite(v46), false) AND coalesce(isfinite(v47), false) AND coalesce(isfinite(v48), false) AND coalesce(isfinite(v49), false) AND coalesce(isfinite(v50), false) AND coalesce(isfinite(v51), false) AND coalesce(isfinite(v52), false) AND coalesce(isfinite(v53), false) AND coalesce(isfinite(v54), false) AND coalesce(isfinite(v55), false) AND coalesce(isfinite(v56), false) AND coalesce(isfinite(v57), false) AND coalesce(isfinite(v58), false) AND coalesce(isfinite(v59), false) AND coalesce(isfinite(v60), false) AND coalesce(isfinite(v61), false) AND coalesce(isfinite(v62), false) AND coalesce(isfinite(v63), false) AND coalesce(isfinite(v64), false)), cents AS (SELECT cell, centroid AS c FROM supplied_centroids), club_cell AS (SELECT cid, clubid, v, cell, d FROM (SELECT cl.cid, cl.clubid, cl.v, ce.cell, list_reduce(list_transform(range(1, 65), lambda i: (cl.v[i]::DOUBLE - ce.c[i]::DOUBLE) * (cl.v[i]::DOUBLE - ce.c[i]::DOUBLE)), lambda s, x: s + x) AS d, row_number() OVER (PARTITION BY cl.cid ORDER BY list_reduce(list_transform(range(1, 65), lambda i: (cl.v[i]::DOUBLE - ce.c[i]::DOUBLE) * (cl.v[i]::DOUBLE - ce.c[i]::DOUBLE)), lambda s, x: s + x), ce.cell) AS rn FROM clubs cl, cents ce) WHERE rn = 1)
SELECT ce.cell, count(cc.cid) AS club_rows, count(DISTINCT cc.clubid) AS distinct_clubs,
  count(cc.cid)::DOUBLE / nullif((SELECT count(*) FROM club_cell), 0) AS share
FROM cents ce LEFT JOIN club_cell cc ON cc.cell = ce.cell GROUP BY ce.cell
