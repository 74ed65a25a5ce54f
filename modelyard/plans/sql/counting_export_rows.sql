SELECT * FROM keyed_export_rows
JOIN (
    SELECT row_id, list([attribute, raw_value] ORDER BY attribute) AS content
    FROM attribute_values
    WHERE raw_value IS NOT NULL
    GROUP BY row_id
) USING (row_id)
WHERE key_value IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY area, model, table_name, snapshot_at, key_value)
