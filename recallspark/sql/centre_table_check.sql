-- Length, finiteness and lowest duplicate of every supplied centre.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT a.cell, len(a.centroid)::INTEGER AS dims,
  coalesce(list_bool_and(list_transform(a.centroid, lambda x: coalesce(isfinite(x), false))), false) AS finite,
  (SELECT min(b.cell) FROM supplied_centroids b WHERE b.cell < a.cell AND b.centroid = a.centroid) AS duplicate_of
FROM supplied_centroids a
