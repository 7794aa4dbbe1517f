-- The export's data files directly in players/ and clubs/, numbered in name order per folder.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH files AS (SELECT path, count(*) AS lines, min(modified_at) AS modified_at FROM vector_files GROUP BY path),
sel AS (SELECT *, split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS name FROM files
  WHERE len(string_split(path, '/')) = 2)
SELECT folder, path, row_number() OVER (PARTITION BY folder ORDER BY path)::INTEGER AS file_order, lines, modified_at
FROM sel WHERE folder IN ('players', 'clubs') AND contains(name, 'part-') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
