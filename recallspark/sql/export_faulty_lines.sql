-- Faulty lines of the export's data files with the first reason that applies.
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
  FROM parsed)
SELECT path, line_no, line, reason FROM judged WHERE reason IS NOT NULL
