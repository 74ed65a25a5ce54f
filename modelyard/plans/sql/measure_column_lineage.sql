WITH RECURSIVE sizes AS (
    SELECT area, model, count(DISTINCT measure) AS n_measures FROM measure_references GROUP BY ALL
),
walks AS (
    SELECT area, model, measure, ref_table, ref_name AS ref_column, 1 AS hops
    FROM measure_references
    WHERE ref_kind = 'column'
    UNION
    SELECT area, model, caller.measure, walks.ref_table, ref_column, hops + 1
    FROM walks JOIN sizes USING (area, model) JOIN measure_references AS caller USING (area, model)
    WHERE caller.ref_kind = 'measure' AND caller.ref_name = walks.measure AND hops < n_measures
)
SELECT area, model, measure, ref_table, ref_column, min(hops) AS hops FROM walks GROUP BY ALL
