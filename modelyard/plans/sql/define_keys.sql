SELECT
    own.*,
    coalesce(attribute = pk_attribute, false) AS is_pk,
    EXISTS (
        SELECT 1 FROM build_entity_links AS links
        WHERE links.area = own.area AND from_entity = own.entity AND from_attribute = own.attribute
    ) AS is_fk
FROM build_attributes AS own LEFT JOIN infer_primary_keys USING (area, entity)
