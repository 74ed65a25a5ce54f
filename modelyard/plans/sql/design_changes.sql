WITH before AS (
    SELECT area, entity, first(attribute ORDER BY priority, attribute) AS old_pk,
        min(attribute) FILTER (is_temporal) AS old_partition_column
    FROM attribute_rows
    GROUP BY ALL
),
after AS (
    SELECT area, entity, first(attribute ORDER BY priority, attribute) AS new_pk,
        min(attribute) FILTER (is_temporal) AS new_partition_column
    FROM (
        SELECT * FROM attribute_rows ANTI JOIN refreshed_models USING (area, model)
        UNION ALL
        SELECT * FROM extracted_attribute_rows SEMI JOIN refreshed_models USING (area, model)
    )
    GROUP BY ALL
)
SELECT
    area, entity, CASE WHEN old_pk IS NULL THEN 'added' WHEN new_pk IS NULL THEN 'removed' ELSE 'changed' END
        AS outcome,
    old_pk, new_pk, old_partition_column, new_partition_column
FROM before FULL JOIN after USING (area, entity)
WHERE old_pk IS DISTINCT FROM new_pk OR old_partition_column IS DISTINCT FROM new_partition_column
