SELECT
    area,
    model,
    count(*) FILTER (kind = 'dangling') AS n_dangling,
    count(*) FILTER (kind = 'measure') AS n_invalid_measures,
    count(*) FILTER (kind = 'fact') AS n_facts_without_numbers,
    count(*) FILTER (kind = 'uncatalogued') AS n_uncatalogued,
    bool_and(kind = 'row') AS passed,
    count(*) FILTER (kind = 'row') AS n_catalog_rows
FROM (
    SELECT area, model, 'row' AS kind FROM dictionary_rows
    UNION ALL SELECT area, model, 'dangling' FROM dangling_relationships
    UNION ALL SELECT area, model, 'measure' FROM invalid_measures
    UNION ALL SELECT area, model, 'fact' FROM facts_without_numbers
    UNION ALL SELECT area, model, 'uncatalogued' FROM uncatalogued_references
    WHERE NOT contains(table_name, 'LocalDateTable')
)
GROUP BY ALL
