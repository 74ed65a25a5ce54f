WITH RECURSIVE reaches AS (
    SELECT area, entity, entity AS other FROM build_entities
    UNION
    SELECT area, entity, parent FROM reaches JOIN entity_dependencies USING (area) WHERE child = other
),
grouped AS (
    SELECT there.area, there.entity, min(there.other) AS load_group, count(*) AS group_size
    FROM reaches AS there
    JOIN reaches AS back ON back.area = there.area AND back.entity = there.other AND back.other = there.entity
    GROUP BY ALL
),
steps AS (
    SELECT DISTINCT edges.area, above.load_group, below.load_group AS next_group
    FROM entity_dependencies AS edges
    JOIN grouped AS below ON below.area = edges.area AND below.entity = child
    JOIN grouped AS above ON above.area = edges.area AND above.entity = parent
    WHERE above.load_group != below.load_group
),
depths AS (
    SELECT area, load_group, 0 AS depth FROM grouped
    UNION
    SELECT area, next_group, depth + 1 FROM depths JOIN steps USING (area, load_group)
)
SELECT area, entity, load_group, group_size, max(depth) AS load_level
FROM grouped JOIN depths USING (area, load_group)
GROUP BY ALL
