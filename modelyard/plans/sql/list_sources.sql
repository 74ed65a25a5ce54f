SELECT area, rel_path[:-6] AS model, rel_path AS file_name, file_path, size_bytes, mtime_ns
FROM source_files
WHERE ends_with(rel_path, '.pbix') AND NOT contains(rel_path, '/')
