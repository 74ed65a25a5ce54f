WITH grid AS (
    SELECT *, lag(content) OVER (PARTITION BY area, model, table_name, key_value ORDER BY snapshot_at) AS earlier
    FROM (SELECT DISTINCT area, model, table_name, snapshot_at FROM table_exports)
    JOIN (SELECT DISTINCT area, model, table_name, key_value FROM counting_export_rows) USING (area, model, table_name)
    LEFT JOIN counting_export_rows USING (area, model, table_name, snapshot_at, key_value)
)
SELECT
    area, model, table_name, snapshot_at, key_value,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    CASE WHEN change_kind = 'update' THEN array_to_string(list_sort(list_distinct(
        [cell[1] FOR cell IN content || earlier IF NOT (list_contains(content, cell) AND list_contains(earlier, cell))]
    )), ',') END AS changed_fields
FROM grid
WHERE content IS DISTINCT FROM earlier
