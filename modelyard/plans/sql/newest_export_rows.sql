SELECT * FROM export_rows QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY area, model, table_name)
