-- Each distinct player ID text with its exact 64-bit integer value, if it is a number.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT roleid, CASE WHEN regexp_full_match(roleid, '[0-9]+(\.0*)?')
  THEN TRY_CAST(regexp_extract(roleid, '^([0-9]+)', 1) AS BIGINT) END AS role_num
FROM (SELECT DISTINCT roleid FROM role_vectors)
