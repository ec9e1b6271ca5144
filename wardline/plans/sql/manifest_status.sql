-- Per manifest path: ok, changed, missing or added between the published and current snapshots.
WITH t AS (
  SELECT snapshot, path, sha256(content) AS sha256 FROM dataset_files
  WHERE regexp_matches(path, '^data/[^/]+\.csv$') OR path = 'data_dictionary.md'
), s AS (SELECT path, sha256 FROM t WHERE snapshot = 'published'),
c AS (SELECT path, sha256 FROM t WHERE snapshot = 'current')
SELECT coalesce(s.path, c.path) AS path,
       CASE WHEN c.path IS NULL THEN 'missing' WHEN s.path IS NULL THEN 'added'
            WHEN s.sha256 = c.sha256 THEN 'ok' ELSE 'changed' END AS status,
       s.sha256 AS published_sha256, c.sha256 AS current_sha256
FROM s FULL OUTER JOIN c ON s.path = c.path
