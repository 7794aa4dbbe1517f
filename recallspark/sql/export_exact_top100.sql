-- Exact 100 nearest club lines of every valid player line of the export.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH lines AS (
  SELECT path, line_no, line, split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS name,
    regexp_replace(line, '\r$', '') AS text
  FROM vector_files
  WHERE len(string_split(path, '/')) = 2 AND split_part(path, '/', 1) IN ('players', 'clubs')
    AND contains(split_part(path, '/', 2), 'part-') AND NOT starts_with(split_part(path, '/', 2), '.')
    AND NOT starts_with(split_part(path, '/', 2), '_') AND line IS NOT NULL),
parsed AS (
  SELECT *, string_split(text, ',') AS f FROM lines WHERE text <> ''),
judged AS (
  SELECT *, CASE
    WHEN len(f) <> 65 THEN 'field_count'
    WHEN trim(f[1]) = '' THEN 'empty_id'
    WHEN list_bool_or(list_transform(f[2:], lambda x: trim(x) = '')) THEN 'empty_value'
    WHEN list_bool_or(list_transform(f[2:], lambda x: regexp_full_match(trim(x), '(?i)[+-]?(nan|inf|infinity)'))) THEN 'not_finite'
    WHEN list_bool_or(list_transform(f[2:], lambda x: NOT regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_a_number'
    END AS reason
  FROM parsed),
pl AS (SELECT row_number() OVER () AS rid, CASE WHEN ltrim(regexp_extract(f[1], '^([0-9]+)', 1), '0') = '' THEN '0'
    ELSE ltrim(regexp_extract(f[1], '^([0-9]+)', 1), '0') END AS roleid,
    list_transform(f[2:], lambda x: trim(x)::FLOAT) AS v
  FROM judged WHERE reason IS NULL AND folder = 'players' AND regexp_full_match(f[1], '[0-9]+(\.0*)?')),
cl AS (SELECT f[1] AS clubid, list_transform(f[2:], lambda x: trim(x)::FLOAT) AS v FROM judged WHERE reason IS NULL AND folder = 'clubs'),
pairs AS (SELECT pl.rid, pl.roleid, cl.clubid, list_reduce(list_transform(range(1, 65), lambda i: (pl.v[i]::DOUBLE - cl.v[i]::DOUBLE) * (pl.v[i]::DOUBLE - cl.v[i]::DOUBLE)), lambda s, x: s + x) AS distance FROM pl, cl),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance, clubid) - 1 AS ranking FROM pairs)
SELECT roleid, clubid, ranking::INTEGER AS ranking, distance FROM ranked WHERE ranking < 100
