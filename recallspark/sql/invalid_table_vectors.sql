-- Player and club rows that cannot be searched, with the reason and first bad coordinate.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT 'role_vectors' AS source, roleid AS id, CASE WHEN v01 IS NULL OR v02 IS NULL OR v03 IS NULL OR v04 IS NULL OR v05 IS NULL OR v06 IS NULL OR v07 IS NULL OR v08 IS NULL OR v09 IS NULL OR v10 IS NULL OR v11 IS NULL OR v12 IS NULL OR v13 IS NULL OR v14 IS NULL OR v15 IS NULL OR v16 IS NULL OR v17 IS NULL OR v18 IS NULL OR v19 IS NULL OR v20 IS NULL OR v21 IS NULL OR v22 IS NULL OR v23 IS NULL OR v24 IS NULL OR v25 IS NULL OR v26 IS NULL OR v27 IS NULL OR v28 IS NULL OR v29 IS NULL OR v30 IS NULL OR v31 IS NULL OR v32 IS NULL OR v33 IS NULL OR v34 IS NULL OR v35 IS NULL OR v36 IS NULL OR v37 IS NULL OR v38 IS NULL OR v39 IS NULL OR v40 IS NULL OR v41 IS NULL OR v42 IS NULL OR v43 IS NULL OR v44 IS NULL OR v45 IS NULL OR v46 IS NULL OR v47 IS NULL OR v48 IS NULL OR v49 IS NULL OR v50 IS NULL OR v51 IS NULL OR v52 IS NULL OR v53 IS NULL OR v54 IS NULL OR v55 IS NULL OR v56 IS NULL OR v57 IS NULL OR v58 IS NULL OR v59 IS NULL OR v60 IS NULL OR v61 IS NULL OR v62 IS NULL OR v63 IS NULL OR v64 IS NULL THEN 'null_coordinate' ELSE 'not_finite' END AS reason, (CASE WHEN coalesce(isfinite(v01), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v02), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v03), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v04), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v05), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v06), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v07), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v08), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v09), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v10), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v11), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v12), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v13), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v14), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v15), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v16), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v17), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v18), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v19), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v20), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v21), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v22), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v23), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v24), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v25), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v26), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v27), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v28), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v29), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v30), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v31), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v32), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v33), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v34), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v35), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v36), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v37), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v38), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v39), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v40), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v41), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v42), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v43), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v44), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v45), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v46), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v47), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v48), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v49), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v50), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v51), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v52), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v53), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v54), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v55), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v56), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v57), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v58), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v59), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v60), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v61), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v62), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v63), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v64), false) THEN 0 ELSE 1 END)::INTEGER AS bad_count, (CASE WHEN NOT coalesce(isfinite(v01), false) THEN 1 WHEN NOT coalesce(isfinite(v02), false) THEN 2 WHEN NOT coalesce(isfinite(v03), false) THEN 3 WHEN NOT coalesce(isfinite(v04), false) THEN 4 WHEN NOT coalesce(isfinite(v05), false) THEN 5 WHEN NOT coalesce(isfinite(v06), false) THEN 6 WHEN NOT coalesce(isfinite(v07), false) THEN 7 WHEN NOT coalesce(isfinite(v08), false) THEN 8 WHEN NOT coalesce(isfinite(v09), false) THEN 9 WHEN NOT coalesce(isfinite(v10), false) THEN 10 WHEN NOT coalesce(isfinite(v11), false) THEN 11 WHEN NOT coalesce(isfinite(v12), false) THEN 12 WHEN NOT coalesce(isfinite(v13), false) THEN 13 WHEN NOT coalesce(isfinite(v14), false) THEN 14 WHEN NOT coalesce(isfinite(v15), false) THEN 15 WHEN NOT coalesce(isfinite(v16), false) THEN 16 WHEN NOT coalesce(isfinite(v17), false) THEN 17 WHEN NOT coalesce(isfinite(v18), false) THEN 18 WHEN NOT coalesce(isfinite(v19), false) THEN 19 WHEN NOT coalesce(isfinite(v20), false) THEN 20 WHEN NOT coalesce(isfinite(v21), false) THEN 21 WHEN NOT coalesce(isfinite(v22), false) THEN 22 WHEN NOT coalesce(isfinite(v23), false) THEN 23 WHEN NOT coalesce(isfinite(v24), false) THEN 24 WHEN NOT coalesce(isfinite(v25), false) THEN 25 WHEN NOT coalesce(isfinite(v26), false) THEN 26 WHEN NOT coalesce(isfinite(v27), false) THEN 27 WHEN NOT coalesce(isfinite(v28), false) THEN 28 WHEN NOT coalesce(isfinite(v29), false) THEN 29 WHEN NOT coalesce(isfinite(v30), false) THEN 30 WHEN NOT coalesce(isfinite(v31), false) THEN 31 WHEN NOT coalesce(isfinite(v32), false) THEN 32 WHEN NOT coalesce(isfinite(v33), false) THEN 33 WHEN NOT coalesce(isfinite(v34), false) THEN 34 WHEN NOT coalesce(isfinite(v35), false) THEN 35 WHEN NOT coalesce(isfinite(v36), false) THEN 36 WHEN NOT coalesce(isfinite(v37), false) THEN 37 WHEN NOT coalesce(isfinite(v38), false) THEN 38 WHEN NOT coalesce(isfinite(v39), false) THEN 39 WHEN NOT coalesce(isfinite(v40), false) THEN 40 WHEN NOT coalesce(isfinite(v41), false) THEN 41 WHEN NOT coalesce(isfinite(v42), false) THEN 42 WHEN NOT coalesce(isfinite(v43), false) THEN 43 WHEN NOT coalesce(isfinite(v44), false) THEN 44 WHEN NOT coalesce(isfinite(v45), false) THEN 45 WHEN NOT coalesce(isfinite(v46), false) THEN 46 WHEN NOT coalesce(isfinite(v47), false) THEN 47 WHEN NOT coalesce(isfinite(v48), false) THEN 48 WHEN NOT coalesce(isfinite(v49), false) THEN 49 WHEN NOT coalesce(isfinite(v50), false) THEN 50 WHEN NOT coalesce(isfinite(v51), false) THEN 51 WHEN NOT coalesce(isfinite(v52), false) THEN 52 WHEN NOT coalesce(isfinite(v53), false) THEN 53 WHEN NOT coalesce(isfinite(v54), false) THEN 54 WHEN NOT coalesce(isfinite(v55), false) THEN 55 WHEN NOT coalesce(isfinite(v56), false) THEN 56 WHEN NOT coalesce(isfinite(v57), false) THEN 57 WHEN NOT coalesce(isfinite(v58), false) THEN 58 WHEN NOT coalesce(isfinite(v59), false) THEN 59 WHEN NOT coalesce(isfinite(v60), false) THEN 60 WHEN NOT coalesce(isfinite(v61), false) THEN 61 WHEN NOT coalesce(isfinite(v62), false) THEN 62 WHEN NOT coalesce(isfinite(v63), false) THEN 63 WHEN NOT coalesce(isfinite(v64), false) THEN 64 END)::INTEGER AS first_bad FROM role_vectors WHERE NOT (coalesce(isfinite(v01), false) AND coalesce(isfinite(v02), false) AND coalesce(isfinite(v03), false) AND coalesce(isfinite(v04), false) AND coalesce(isfinite(v05), false) AND coalesce(isfinite(v06), false) AND coalesce(isfinite(v07), false) AND coalesce(isfinite(v08), false) AND coalesce(isfinite(v09), false) AND coalesce(isfinite(v10), false) AND coalesce(isfinite(v11), false) AND coalesce(isfinite(v12), false) AND coalesce(isfinite(v13), false) AND coalesce(isfinite(v14), false) AND coalesce(isfinite(v15), false) AND coalesce(isfinite(v16), false) AND coalesce(isfinite(v17), false) AND coalesce(isfinite(v18), false) AND coalesce(isfinite(v19), false) AND coalesce(isfinite(v20), false) AND coalesce(isfinite(v21), false) AND coalesce(isfinite(v22), false) AND coalesce(isfinite(v23), false) AND coalesce(isfinite(v24), false) AND coalesce(isfinite(v25), false) AND coalesce(isfinite(v26), false) AND coalesce(isfinite(v27), false) AND coalesce(isfinite(v28), false) AND coalesce(isfinite(v29), false) AND coalesce(isfinite(v30), false) AND coalesce(isfinite(v31), false) AND coalesce(isfinite(v32), false) AND coalesce(isfinite(v33), false) AND coalesce(isfinite(v34), false) AND coalesce(isfinite(v35), false) AND coalesce(isfinite(v36), false) AND coalesce(isfinite(v37), false) AND coalesce(isfinite(v38), false) AND coalesce(isfinite(v39), false) AND coalesce(isfinite(v40), false) AND coalesce(isfinite(v41), false) AND coalesce(isfinite(v42), false) AND coalesce(isfinite(v43), false) AND coalesce(isfinite(v44), false) AND coalesce(isfinite(v45), false) AND coalesce(isfinite(v46), false) AND coalesce(isfinite(v47), false) AND coalesce(isfinite(v48), false) AND coalesce(isfinite(v49), false) AND coalesce(isfinite(v50), false) AND coalesce(isfinite(v51), false) AND coalesce(isfinite(v52), false) AND coalesce(isfinite(v53), false) AND coalesce(isfinite(v54), false) AND coalesce(isfinite(v55), false) AND coalesce(isfinite(v56), false) AND coalesce(isfinite(v57), false) AND coalesce(isfinite(v58), false) AND coalesce(isfinite(v59), false) AND coalesce(isfinite(v60), false) AND coalesce(isfinite(v61), false) AND coalesce(isfinite(v62), false) AND coalesce(isfinite(v63), false) AND coalesce(isfinite(v64), false))
UNION ALL
SELECT 'club_vectors' AS source, clubid::VARCHAR AS id, CASE WHEN v01 IS NULL OR v02 IS NULL OR v03 IS NULL OR v04 IS NULL OR v05 IS NULL OR v06 IS NULL OR v07 IS NULL OR v08 IS NULL OR v09 IS NULL OR v10 IS NULL OR v11 IS NULL OR v12 IS NULL OR v13 IS NULL OR v14 IS NULL OR v15 IS NULL OR v16 IS NULL OR v17 IS NULL OR v18 IS NULL OR v19 IS NULL OR v20 IS NULL OR v21 IS NULL OR v22 IS NULL OR v23 IS NULL OR v24 IS NULL OR v25 IS NULL OR v26 IS NULL OR v27 IS NULL OR v28 IS NULL OR v29 IS NULL OR v30 IS NULL OR v31 IS NULL OR v32 IS NULL OR v33 IS NULL OR v34 IS NULL OR v35 IS NULL OR v36 IS NULL OR v37 IS NULL OR v38 IS NULL OR v39 IS NULL OR v40 IS NULL OR v41 IS NULL OR v42 IS NULL OR v43 IS NULL OR v44 IS NULL OR v45 IS NULL OR v46 IS NULL OR v47 IS NULL OR v48 IS NULL OR v49 IS NULL OR v50 IS NULL OR v51 IS NULL OR v52 IS NULL OR v53 IS NULL OR v54 IS NULL OR v55 IS NULL OR v56 IS NULL OR v57 IS NULL OR v58 IS NULL OR v59 IS NULL OR v60 IS NULL OR v61 IS NULL OR v62 IS NULL OR v63 IS NULL OR v64 IS NULL THEN 'null_coordinate' ELSE 'not_finite' END AS reason, (CASE WHEN coalesce(isfinite(v01), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v02), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v03), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v04), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v05), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v06), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v07), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v08), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v09), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v10), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v11), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v12), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v13), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v14), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v15), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v16), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v17), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v18), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v19), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v20), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v21), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v22), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v23), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v24), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v25), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v26), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v27), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v28), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v29), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v30), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v31), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v32), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v33), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v34), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v35), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v36), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v37), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v38), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v39), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v40), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v41), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v42), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v43), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v44), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v45), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v46), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v47), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v48), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v49), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v50), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v51), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v52), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v53), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v54), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v55), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v56), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v57), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v58), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v59), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v60), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v61), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v62), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v63), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(isfinite(v64), false) THEN 0 ELSE 1 END)::INTEGER AS bad_count, (CASE WHEN NOT coalesce(isfinite(v01), false) THEN 1 WHEN NOT coalesce(isfinite(v02), false) THEN 2 WHEN NOT coalesce(isfinite(v03), false) THEN 3 WHEN NOT coalesce(isfinite(v04), false) THEN 4 WHEN NOT coalesce(isfinite(v05), false) THEN 5 WHEN NOT coalesce(isfinite(v06), false) THEN 6 WHEN NOT coalesce(isfinite(v07), false) THEN 7 WHEN NOT coalesce(isfinite(v08), false) THEN 8 WHEN NOT coalesce(isfinite(v09), false) THEN 9 WHEN NOT coalesce(isfinite(v10), false) THEN 10 WHEN NOT coalesce(isfinite(v11), false) THEN 11 WHEN NOT coalesce(isfinite(v12), false) THEN 12 WHEN NOT coalesce(isfinite(v13), false) THEN 13 WHEN NOT coalesce(isfinite(v14), false) THEN 14 WHEN NOT coalesce(isfinite(v15), false) THEN 15 WHEN NOT coalesce(isfinite(v16), false) THEN 16 WHEN NOT coalesce(isfinite(v17), false) THEN 17 WHEN NOT coalesce(isfinite(v18), false) THEN 18 WHEN NOT coalesce(isfinite(v19), false) THEN 19 WHEN NOT coalesce(isfinite(v20), false) THEN 20 WHEN NOT coalesce(isfinite(v21), false) THEN 21 WHEN NOT coalesce(isfinite(v22), false) THEN 22 WHEN NOT coalesce(isfinite(v23), false) THEN 23 WHEN NOT coalesce(isfinite(v24), false) THEN 24 WHEN NOT coalesce(isfinite(v25), false) THEN 25 WHEN NOT coalesce(isfinite(v26), false) THEN 26 WHEN NOT coalesce(isfinite(v27), false) THEN 27 WHEN NOT coalesce(isfinite(v28), false) THEN 28 WHEN NOT coalesce(isfinite(v29), false) THEN 29 WHEN NOT coalesce(isfinite(v30), false) THEN 30 WHEN NOT coalesce(isfinite(v31), false) THEN 31 WHEN NOT coalesce(isfinite(v32), false) THEN 32 WHEN NOT coalesce(isfinite(v33), false) THEN 33 WHEN NOT coalesce(isfinite(v34), false) THEN 34 WHEN NOT coalesce(isfinite(v35), false) THEN 35 WHEN NOT coalesce(isfinite(v36), false) THEN 36 WHEN NOT coalesce(isfinite(v37), false) THEN 37 WHEN NOT coalesce(isfinite(v38), false) THEN 38 WHEN NOT coalesce(isfinite(v39), false) THEN 39 WHEN NOT coalesce(isfinite(v40), false) THEN 40 WHEN NOT coalesce(isfinite(v41), false) THEN 41 WHEN NOT coalesce(isfinite(v42), false) THEN 42 WHEN NOT coalesce(isfinite(v43), false) THEN 43 WHEN NOT coalesce(isfinite(v44), false) THEN 44 WHEN NOT coalesce(isfinite(v45), false) THEN 45 WHEN NOT coalesce(isfinite(v46), false) THEN 46 WHEN NOT coalesce(isfinite(v47), false) THEN 47 WHEN NOT coalesce(isfinite(v48), false) THEN 48 WHEN NOT coalesce(isfinite(v49), false) THEN 49 WHEN NOT coalesce(isfinite(v50), false) THEN 50 WHEN NOT coalesce(isfinite(v51), false) THEN 51 WHEN NOT coalesce(isfinite(v52), false) THEN 52 WHEN NOT coalesce(isfinite(v53), false) THEN 53 WHEN NOT coalesce(isfinite(v54), false) THEN 54 WHEN NOT coalesce(isfinite(v55), false) THEN 55 WHEN NOT coalesce(isfinite(v56), false) THEN 56 WHEN NOT coalesce(isfinite(v57), false) THEN 57 WHEN NOT coalesce(isfinite(v58), false) THEN 58 WHEN NOT coalesce(isfinite(v59), false) THEN 59 WHEN NOT coalesce(isfinite(v60), false) THEN 60 WHEN NOT coalesce(isfinite(v61), false) THEN 61 WHEN NOT coalesce(isfinite(v62), false) THEN 62 WHEN NOT coalesce(isfinite(v63), false) THEN 63 WHEN NOT coalesce(isfinite(v64), false) THEN 64 END)::INTEGER AS first_bad FROM club_vectors WHERE NOT (coalesce(isfinite(v01), false) AND coalesce(isfinite(v02), false) AND coalesce(isfinite(v03), false) AND coalesce(isfinite(v04), false) AND coalesce(isfinite(v05), false) AND coalesce(isfinite(v06), false) AND coalesce(isfinite(v07), false) AND coalesce(isfinite(v08), false) AND coalesce(isfinite(v09), false) AND coalesce(isfinite(v10), false) AND coalesce(isfinite(v11), false) AND coalesce(isfinite(v12), false) AND coalesce(isfinite(v13), false) AND coalesce(isfinite(v14), false) AND coalesce(isfinite(v15), false) AND coalesce(isfinite(v16), false) AND coalesce(isfinite(v17), false) AND coalesce(isfinite(v18), false) AND coalesce(isfinite(v19), false) AND coalesce(isfinite(v20), false) AND coalesce(isfinite(v21), false) AND coalesce(isfinite(v22), false) AND coalesce(isfinite(v23), false) AND coalesce(isfinite(v24), false) AND coalesce(isfinite(v25), false) AND coalesce(isfinite(v26), false) AND coalesce(isfinite(v27), false) AND coalesce(isfinite(v28), false) AND coalesce(isfinite(v29), false) AND coalesce(isfinite(v30), false) AND coalesce(isfinite(v31), false) AND coalesce(isfinite(v32), false) AND coalesce(isfinite(v33), false) AND coalesce(isfinite(v34), false) AND coalesce(isfinite(v35), false) AND coalesce(isfinite(v36), false) AND coalesce(isfinite(v37), false) AND coalesce(isfinite(v38), false) AND coalesce(isfinite(v39), false) AND coalesce(isfinite(v40), false) AND coalesce(isfinite(v41), false) AND coalesce(isfinite(v42), false) AND coalesce(isfinite(v43), false) AND coalesce(isfinite(v44), false) AND coalesce(isfinite(v45), false) AND coalesce(isfinite(v46), false) AND coalesce(isfinite(v47), false) AND coalesce(isfinite(v48), false) AND coalesce(isfinite(v49), false) AND coalesce(isfinite(v50), false) AND coalesce(isfinite(v51), false) AND coalesce(isfinite(v52), false) AND coalesce(isfinite(v53), false) AND coalesce(isfinite(v54), false) AND coalesce(isfinite(v55), false) AND coalesce(isfinite(v56), false) AND coalesce(isfinite(v57), false) AND coalesce(isfinite(v58), false) AND coalesce(isfinite(v59), false) AND coalesce(isfinite(v60), false) AND coalesce(isfinite(v61), false) AND coalesce(isfinite(v62), false) AND coalesce(isfinite(v63), false) AND coalesce(isfinite(v64), false))
