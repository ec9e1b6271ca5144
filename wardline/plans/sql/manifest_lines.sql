-- Lines of the published snapshot's manifest, numbered by lower-cased path.
WITH t AS (
  SELECT path, sha256(content) AS sha256 FROM dataset_files
  WHERE snapshot = 'published' AND (regexp_matches(path, '^data/[^/]+\.csv$') OR path = 'data_dictionary.md')
)
SELECT CAST(row_number() OVER (ORDER BY lower(path), path) AS INTEGER) AS line_no, path, sha256,
       sha256 || '  ' || path AS line
FROM t
