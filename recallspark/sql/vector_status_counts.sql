-- Rows and distinct IDs per source table and vector status.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT source, status, count(*) AS row_count, count(DISTINCT id) AS id_count FROM (
  SELECT 'role_vectors' AS source, CASE WHEN v01 IS NULL OR v02 IS NULL OR v03 IS NULL OR v04 IS NULL OR v05 IS NULL OR v06 IS NULL OR v07 IS NULL OR v08 IS NULL OR v09 IS NULL OR v10 IS NULL OR v11 IS NULL OR v12 IS NULL OR v13 IS NULL OR v14 IS NULL OR v15 IS NULL OR v16 IS NULL OR v17 IS NULL OR v18 IS NULL OR v19 IS NULL OR v20 IS NULL OR v21 IS NULL OR v22 IS NULL OR v23 IS NULL OR v24 IS NULL OR v25 IS NULL OR v26 IS NULL OR v27 IS NULL OR v28 IS NULL OR v29 IS NULL OR v30 IS NULL OR v31 IS NULL OR v32 IS NULL OR v33 IS NULL OR v34 IS NULL OR v35 IS NULL OR v36 IS NULL OR v37 IS NULL OR v38 IS NULL OR v39 IS NULL OR v40 IS NULL OR v41 IS NULL OR v42 IS NULL OR v43 IS NULL OR v44 IS NULL OR v45 IS NULL OR v46 IS NULL OR v47 IS NULL OR v48 IS NULL OR v49 IS NULL OR v50 IS NULL OR v51 IS NULL OR v52 IS NULL OR v53 IS NULL OR v54 IS NULL OR v55 IS NULL OR v56 IS NULL OR v57 IS NULL OR v58 IS NULL OR v59 IS NULL OR v60 IS NULL OR v61 IS NULL OR v62 IS NULL OR v63 IS NULL OR v64 IS NULL THEN 'null_coordinate' WHEN NOT (coalesce(isfinite(v01), false) AND coalesce(isfinite(v02), false) AND coalesce(isfinite(v03), false) AND coalesce(isfinite(v04), false) AND coalesce(isfinite(v05), false) AND coalesce(isfinite(v06), false) AND coalesce(isfinite(v07), false) AND coalesce(isfinite(v08), false) AND coalesce(isfinite(v09), false) AND coalesce(isfinite(v10), false) AND coalesce(isfinite(v11), false) AND coalesce(isfinite(v12), false) AND coalesce(isfinite(v13), false) AND coalesce(isfinite(v14), false) AND coalesce(isfinite(v15), false) AND coalesce(isfinite(v16), false) AND coalesce(isfinite(v17), false) AND coalesce(isfinite(v18), false) AND coalesce(isfinite(v19), false) AND coalesce(isfinite(v20), false) AND coalesce(isfinite(v21), false) AND coalesce(isfinite(v22), false) AND coalesce(isfinite(v23), false) AND coalesce(isfinite(v24), false) AND coalesce(isfinite(v25), false) AND coalesce(isfinite(v26), false) AND coalesce(isfinite(v27), false) AND coalesce(isfinite(v28), false) AND coalesce(isfinite(v29), false) AND coalesce(isfinite(v30), false) AND coalesce(isfinite(v31), false) AND coalesce(isfinite(v32), false) AND coalesce(isfinite(v33), false) AND coalesce(isfinite(v34), false) AND coalesce(isfinite(v35), false) AND coalesce(isfinite(v36), false) AND coalesce(isfinite(v37), false) AND coalesce(isfinite(v38), false) AND coalesce(isfinite(v39), false) AND coalesce(isfinite(v40), false) AND coalesce(isfinite(v41), false) AND coalesce(isfinite(v42), false) AND coalesce(isfinite(v43), false) AND coalesce(isfinite(v44), false) AND coalesce(isfinite(v45), false) AND coalesce(isfinite(v46), false) AND coalesce(isfinite(v47), false) AND coalesce(isfinite(v48), false) AND coalesce(isfinite(v49), false) AND coalesce(isfinite(v50), false) AND coalesce(isfinite(v51), false) AND coalesce(isfinite(v52), false) AND coalesce(isfinite(v53), false) AND coalesce(isfinite(v54), false) AND coalesce(isfinite(v55), false) AND coalesce(isfinite(v56), false) AND coalesce(isfinite(v57), false) AND coalesce(isfinite(v58), false) AND coalesce(isfinite(v59), false) AND coalesce(isfinite(v60), false) AND coalesce(isfinite(v61), false) AND coalesce(isfinite(v62), false) AND coalesce(isfinite(v63), false) AND coalesce(isfinite(v64), false)) THEN 'not_finite' WHEN v01 = 0 AND v02 = 0 AND v03 = 0 AND v04 = 0 AND v05 = 0 AND v06 = 0 AND v07 = 0 AND v08 = 0 AND v09 = 0 AND v10 = 0 AND v11 = 0 AND v12 = 0 AND v13 = 0 AND v14 = 0 AND v15 = 0 AND v16 = 0 AND v17 = 0 AND v18 = 0 AND v19 = 0 AND v20 = 0 AND v21 = 0 AND v22 = 0 AND v23 = 0 AND v24 = 0 AND v25 = 0 AND v26 = 0 AND v27 = 0 AND v28 = 0 AND v29 = 0 AND v30 = 0 AND v31 = 0 AND v32 = 0 AND v33 = 0 AND v34 = 0 AND v35 = 0 AND v36 = 0 AND v37 = 0 AND v38 = 0 AND v39 = 0 AND v40 = 0 AND v41 = 0 AND v42 = 0 AND v43 = 0 AND v44 = 0 AND v45 = 0 AND v46 = 0 AND v47 = 0 AND v48 = 0 AND v49 = 0 AND v50 = 0 AND v51 = 0 AND v52 = 0 AND v53 = 0 AND v54 = 0 AND v55 = 0 AND v56 = 0 AND v57 = 0 AND v58 = 0 AND v59 = 0 AND v60 = 0 AND v61 = 0 AND v62 = 0 AND v63 = 0 AND v64 = 0 THEN 'valid_zero' ELSE 'valid' END AS status, roleid AS id FROM role_vectors
  UNION ALL
  SELECT 'club_vectors' AS source, CASE WHEN v01 IS NULL OR v02 IS NULL OR v03 IS NULL OR v04 IS NULL OR v05 IS NULL OR v06 IS NULL OR v07 IS NULL OR v08 IS NULL OR v09 IS NULL OR v10 IS NULL OR v11 IS NULL OR v12 IS NULL OR v13 IS NULL OR v14 IS NULL OR v15 IS NULL OR v16 IS NULL OR v17 IS NULL OR v18 IS NULL OR v19 IS NULL OR v20 IS NULL OR v21 IS NULL OR v22 IS NULL OR v23 IS NULL OR v24 IS NULL OR v25 IS NULL OR v26 IS NULL OR v27 IS NULL OR v28 IS NULL OR v29 IS NULL OR v30 IS NULL OR v31 IS NULL OR v32 IS NULL OR v33 IS NULL OR v34 IS NULL OR v35 IS NULL OR v36 IS NULL OR v37 IS NULL OR v38 IS NULL OR v39 IS NULL OR v40 IS NULL OR v41 IS NULL OR v42 IS NULL OR v43 IS NULL OR v44 IS NULL OR v45 IS NULL OR v46 IS NULL OR v47 IS NULL OR v48 IS NULL OR v49 IS NULL OR v50 IS NULL OR v51 IS NULL OR v52 IS NULL OR v53 IS NULL OR v54 IS NULL OR v55 IS NULL OR v56 IS NULL OR v57 IS NULL OR v58 IS NULL OR v59 IS NULL OR v60 IS NULL OR v61 IS NULL OR v62 IS NULL OR v63 IS NULL OR v64 IS NULL THEN 'null_coordinate' WHEN NOT (coalesce(isfinite(v01), false) AND coalesce(isfinite(v02), false) AND coalesce(isfinite(v03), false) AND coalesce(isfinite(v04), false) AND coalesce(isfinite(v05), false) AND coalesce(isfinite(v06), false) AND coalesce(isfinite(v07), false) AND coalesce(isfinite(v08), false) AND coalesce(isfinite(v09), false) AND coalesce(isfinite(v10), false) AND coalesce(isfinite(v11), false) AND coalesce(isfinite(v12), false) AND coalesce(isfinite(v13), false) AND coalesce(isfinite(v14), false) AND coalesce(isfinite(v15), false) AND coalesce(isfinite(v16), false) AND coalesce(isfinite(v17), false) AND coalesce(isfinite(v18), false) AND coalesce(isfinite(v19), false) AND coalesce(isfinite(v20), false) AND coalesce(isfinite(v21), false) AND coalesce(isfinite(v22), false) AND coalesce(isfinite(v23), false) AND coalesce(isfinite(v24), false) AND coalesce(isfinite(v25), false) AND coalesce(isfinite(v26), false) AND coalesce(isfinite(v27), false) AND coalesce(isfinite(v28), false) AND coalesce(isfinite(v29), false) AND coalesce(isfinite(v30), false) AND coalesce(isfinite(v31), false) AND coalesce(isfinite(v32), false) AND coalesce(isfinite(v33), false) AND coalesce(isfinite(v34), false) AND coalesce(isfinite(v35), false) AND coalesce(isfinite(v36), false) AND coalesce(isfinite(v37), false) AND coalesce(isfinite(v38), false) AND coalesce(isfinite(v39), false) AND coalesce(isfinite(v40), false) AND coalesce(isfinite(v41), false) AND coalesce(isfinite(v42), false) AND coalesce(isfinite(v43), false) AND coalesce(isfinite(v44), false) AND coalesce(isfinite(v45), false) AND coalesce(isfinite(v46), false) AND coalesce(isfinite(v47), false) AND coalesce(isfinite(v48), false) AND coalesce(isfinite(v49), false) AND coalesce(isfinite(v50), false) AND coalesce(isfinite(v51), false) AND coalesce(isfinite(v52), false) AND coalesce(isfinite(v53), false) AND coalesce(isfinite(v54), false) AND coalesce(isfinite(v55), false) AND coalesce(isfinite(v56), false) AND coalesce(isfinite(v57), false) AND coalesce(isfinite(v58), false) AND coalesce(isfinite(v59), false) AND coalesce(isfinite(v60), false) AND coalesce(isfinite(v61), false) AND coalesce(isfinite(v62), false) AND coalesce(isfinite(v63), false) AND coalesce(isfinite(v64), false)) THEN 'not_finite' WHEN v01 = 0 AND v02 = 0 AND v03 = 0 AND v04 = 0 AND v05 = 0 AND v06 = 0 AND v07 = 0 AND v08 = 0 AND v09 = 0 AND v10 = 0 AND v11 = 0 AND v12 = 0 AND v13 = 0 AND v14 = 0 AND v15 = 0 AND v16 = 0 AND v17 = 0 AND v18 = 0 AND v19 = 0 AND v20 = 0 AND v21 = 0 AND v22 = 0 AND v23 = 0 AND v24 = 0 AND v25 = 0 AND v26 = 0 AND v27 = 0 AND v28 = 0 AND v29 = 0 AND v30 = 0 AND v31 = 0 AND v32 = 0 AND v33 = 0 AND v34 = 0 AND v35 = 0 AND v36 = 0 AND v37 = 0 AND v38 = 0 AND v39 = 0 AND v40 = 0 AND v41 = 0 AND v42 = 0 AND v43 = 0 AND v44 = 0 AND v45 = 0 AND v46 = 0 AND v47 = 0 AND v48 = 0 AND v49 = 0 AND v50 = 0 AND v51 = 0 AND v52 = 0 AND v53 = 0 AND v54 = 0 AND v55 = 0 AND v56 = 0 AND v57 = 0 AND v58 = 0 AND v59 = 0 AND v60 = 0 AND v61 = 0 AND v62 = 0 AND v63 = 0 AND v64 = 0 THEN 'valid_zero' ELSE 'valid' END AS status, clubid::VARCHAR AS id FROM club_vectors
) GROUP BY source, status
