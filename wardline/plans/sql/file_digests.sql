-- SHA-256 of every release file's bytes.
SELECT file_id, snapshot, path, sha256(content) AS sha256 FROM dataset_files
