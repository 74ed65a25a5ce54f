WITH sizes AS (SELECT area, model, table_name, snapshot_at, count(*) AS n_rows FROM export_rows GROUP BY ALL),
promised AS (
    SELECT DISTINCT area, model, table_name, snapshot_at, attribute, true AS is_promised
    FROM sizes JOIN attribute_rows USING (area, model, table_name)
),
delivered AS (
    SELECT area, model, table_name, snapshot_at, attribute, count(*) AS n_with
    FROM export_rows JOIN attribute_values USING (row_id)
    GROUP BY ALL
),
compared AS (SELECT * FROM promised FULL JOIN delivered USING (area, model, table_name, snapshot_at, attribute))
SELECT area, model, table_name, snapshot_at, attribute AS bronze_field, CASE
    WHEN is_promised IS NULL THEN 'unexpected'
    WHEN n_with IS NULL THEN 'missing'
    WHEN n_with < n_rows THEN 'partial'
END AS problem, n_rows, coalesce(n_with, 0) AS n_rows_with_field
FROM compared JOIN sizes USING (area, model, table_name, snapshot_at)
WHERE problem IS NOT NULL
