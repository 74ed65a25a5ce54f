WITH RECURSIVE neighbours AS (
    SELECT area, unnest([child, parent]) AS other, unnest([parent, child]) AS neighbour FROM entity_dependencies
),
connected AS (
    SELECT area, entity, entity AS other FROM build_entities
    UNION
    SELECT area, entity, neighbour FROM connected JOIN neighbours USING (area, other)
)
SELECT area, entity, min(other) AS group_entity, count(*) AS group_size FROM connected GROUP BY ALL
