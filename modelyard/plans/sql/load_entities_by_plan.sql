WITH strategies AS (
    SELECT area, entity, first(history_strategy ORDER BY history_strategy != 'append_only') AS history_strategy
    FROM recommend_history
    GROUP BY area, entity
),
newest AS (SELECT area, model, table_name, max(snapshot_at) AS newest_at FROM table_exports GROUP BY ALL),
kept AS (
    SELECT * FROM counting_export_rows JOIN strategies USING (area, entity) JOIN newest USING (area, model, table_name)
    WINDOW same_key AS (PARTITION BY area, model, table_name, key_value)
    QUALIFY CASE history_strategy
        WHEN 'append_only' THEN snapshot_at = min(snapshot_at) OVER same_key
        WHEN 'scd1' THEN snapshot_at = max(snapshot_at) OVER same_key
        WHEN 'scd2' THEN content IS DISTINCT FROM lag(content) OVER (same_key ORDER BY snapshot_at)
        ELSE snapshot_at = newest_at
    END
)
SELECT
    row_id, area, model, table_name, history_strategy, key_value, snapshot_at AS valid_from,
    CASE WHEN history_strategy = 'scd2'
        THEN lead(snapshot_at) OVER (PARTITION BY area, model, table_name, key_value ORDER BY snapshot_at)
    END AS valid_to
FROM kept
