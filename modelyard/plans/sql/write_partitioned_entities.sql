WITH layouts AS (
    SELECT plan.area, plan.entity, partition_column, CASE
        WHEN partition_column IS NULL THEN 'unpartitioned'
        WHEN target_type NOT IN ('date', 'timestamp') THEN 'not_temporal'
        WHEN bool_or(grain = 'mensual') THEN 'mensual'
        ELSE 'trimestral'
    END AS layout
    FROM recommend_partitioning AS plan
    LEFT JOIN silver_table_schemas AS target
        ON target.area = plan.area AND target.entity = plan.entity AND target.attribute = partition_column
    GROUP BY plan.area, plan.entity, partition_column, target_type
),
times AS (SELECT row_id, attribute AS partition_column, time_value FROM conform_entity_values)
SELECT area, entity, CASE layout
    WHEN 'mensual' THEN coalesce(strftime(time_value, '%Y-%m'), 'unknown')
    WHEN 'trimestral' THEN coalesce(strftime(time_value, '%Y-Q') || quarter(time_value), 'unknown')
END AS partition_value, partition_column, layout, count(*) AS n_rows
FROM export_rows JOIN layouts USING (area, entity) LEFT JOIN times USING (row_id, partition_column)
GROUP BY ALL
