WITH headers AS (
    SELECT area, model, count(*) AS n_headers
    FROM table_files JOIN stripped_lines USING (area, model, rel_path)
    WHERE starts_with(line, 'measure ')
    GROUP BY ALL
)
SELECT
    area,
    count(*) AS n_sources,
    count(*) FILTER (ok) AS n_ok,
    count(*) FILTER (NOT ok) AS n_failed,
    sum(if(ok, n_tables, 0))::BIGINT AS n_tables,
    sum(if(ok, n_columns, 0))::BIGINT AS n_columns,
    sum(if(ok, n_measures, 0))::BIGINT AS n_measures,
    sum(if(ok, n_relationships, 0))::BIGINT AS n_relationships,
    sum(if(ok, coalesce(n_headers, 0), 0))::BIGINT AS n_measure_headers,
    sum(if(ok, coalesce(n_headers, 0) - n_measures, 0))::BIGINT AS n_measures_lost,
    sum(if(ok, n_blank_formulas, 0))::BIGINT AS n_blank_formulas
FROM model_status LEFT JOIN extracted_counts USING (area, model) LEFT JOIN headers USING (area, model)
GROUP BY area
