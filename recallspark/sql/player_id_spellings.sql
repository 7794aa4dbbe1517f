-- Numbers exported under two or more spellings.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH nums AS (
  SELECT roleid, CASE WHEN regexp_full_match(roleid, '[0-9]+(\.0*)?')
    THEN TRY_CAST(regexp_extract(roleid, '^([0-9]+)', 1) AS BIGINT) END AS role_num
  FROM role_vectors)
SELECT role_num, list_sort(list(DISTINCT roleid)) AS spellings, count(*) AS row_count
FROM nums WHERE role_num IS NOT NULL GROUP BY role_num HAVING count(DISTINCT roleid) >= 2
