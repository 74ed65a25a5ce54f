SELECT
    area,
    (row_number() OVER (PARTITION BY area ORDER BY kind))::INT AS position,
    TIMESTAMP '2026-03-01' AS generated_at,
    count(*) OVER (PARTITION BY area) AS artifact_count,
    rel_path,
    size_bytes,
    modified_at
FROM latest_artifacts
