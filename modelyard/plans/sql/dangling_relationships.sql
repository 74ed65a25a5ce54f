SELECT area, model, from_table, from_column, to_table, to_column, side
FROM build_entity_links AS links, (VALUES ('from'), ('to')) AS sides (side)
WHERE rel_class = 'negocio' AND NOT EXISTS (
    SELECT 1 FROM dict_tables AS listed
    WHERE listed.area = links.area AND listed.model = links.model
        AND listed.table_name = if(side = 'from', from_table, to_table)
)
