WITH RECURSIVE edges AS (
    SELECT DISTINCT area, model, from_table, to_table
    FROM build_entity_links
    WHERE rel_class = 'negocio' AND from_table != to_table
),
sizes AS (SELECT area, model, count(DISTINCT from_table) AS n_tables FROM edges GROUP BY ALL),
walks AS (
    SELECT *, 1 AS hops, 1::HUGEINT AS n_walks FROM edges
    UNION ALL
    SELECT area, model, walks.from_table, edges.to_table, hops + 1, sum(n_walks)
    FROM walks JOIN sizes USING (area, model) JOIN edges USING (area, model)
    WHERE edges.from_table = walks.to_table AND hops < n_tables
    GROUP BY ALL
)
SELECT area, model, from_table, to_table, min(hops) AS hops, arg_min(n_walks, hops)::BIGINT AS n_shortest_paths
FROM walks
WHERE from_table != to_table
GROUP BY ALL
