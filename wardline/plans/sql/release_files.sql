-- Current release files a manifest covers, with their sizes.
SELECT path, CAST(octet_length(content) AS BIGINT) AS size_bytes FROM dataset_files
WHERE snapshot = 'current' AND (regexp_matches(path, '^data/[^/]+\.csv$') OR path = 'data_dictionary.md')
