WITH held AS (
    SELECT area, model, entity, attribute, raw_value FROM newest_export_rows JOIN attribute_values USING (row_id)
    WHERE raw_value IS NOT NULL
),
children AS (
    SELECT area, model, entity, fk_attribute, ref_entity, raw_value AS orphan_value, ref_pk, count(*) AS n_rows
    FROM held JOIN infer_foreign_keys USING (area, entity)
    WHERE attribute = fk_attribute AND ref_pk IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM children
SEMI JOIN (SELECT area, model, entity AS ref_entity FROM newest_export_rows) USING (area, model, ref_entity)
ANTI JOIN held AS parents (area, model, ref_entity, ref_pk, orphan_value)
    USING (area, model, ref_entity, ref_pk, orphan_value)
