WITH live AS MATERIALIZED (SELECT * FROM consolidate_dictionaries)
SELECT * FROM (
    WITH dict_tables AS (SELECT area, model, table_name, detail AS table_class FROM live WHERE relation = 'tables'),
    dict_columns AS (
        SELECT area, model, table_name, item_name AS column_name, detail AS source_type
        FROM live WHERE relation = 'columns'
    ),
    dict_measures AS (
        SELECT area, model, table_name, item_name AS measure_name, detail AS dax FROM live WHERE relation = 'measures'
    ),
    dict_relationships AS (
        SELECT area, model, table_name AS from_table, item_name AS from_column, to_table, to_column
        FROM live WHERE relation = 'relationships'
    ),
    delivered AS (
        SELECT area, unnest([1, 2]) AS kind FROM live
        UNION ALL SELECT area, 3 FROM {build_entities}
        UNION ALL SELECT area, 3 FROM {build_attributes}
        UNION ALL SELECT area, 3 FROM {build_entity_links}
        UNION ALL SELECT area, 4 FROM {infer_primary_keys}
        UNION ALL SELECT area, 4 FROM {infer_foreign_keys}
        UNION ALL SELECT area, 4 FROM {define_keys}
        UNION ALL SELECT area, 5 FROM {recommend_partitioning}
        UNION ALL SELECT area, 6 FROM {recommend_history}
        UNION ALL SELECT area, 7 FROM {bronze_objects}
        UNION ALL SELECT area, unnest([7, 8]) FROM {build_bronze_contract}
    ),
    classed AS (
        SELECT area, count(*) AS n_classed FROM dict_columns
        SEMI JOIN (SELECT * FROM {build_entities} WHERE class_canon IS NOT NULL) USING (area, model, table_name)
        GROUP BY area
    )
    SELECT
        area,
        kind::INT AS kind,
        coalesce(n_delivered, 0) + if(kind = 3, 5, 0) AS n_rows,  -- the canonical model has five summary rows
        CASE WHEN kind <= 2 THEN coalesce(n_classed, 0) END AS n_classed_columns
    FROM (SELECT area, unnest(range(1, 9)) AS kind FROM (SELECT DISTINCT area FROM live))
    LEFT JOIN (SELECT area, kind, count(*) AS n_delivered FROM delivered GROUP BY ALL) USING (area, kind)
    LEFT JOIN classed USING (area)
)
