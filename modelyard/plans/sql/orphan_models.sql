SELECT
    area,
    model,
    count(*) FILTER (relation = 'tables') AS n_tables,
    count(*) FILTER (relation = 'columns') AS n_columns,
    count(*) FILTER (relation = 'measures') AS n_measures,
    count(*) FILTER (relation = 'relationships') AS n_relationships
FROM dictionary_rows ANTI JOIN list_sources USING (area, model)
GROUP BY ALL
