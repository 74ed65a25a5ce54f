SELECT area, model, state, file_path, size_bytes, mtime_ns
FROM detect_model_changes JOIN list_sources USING (area, model)
WHERE action = 'unpack'
