SELECT
    area,
    model,
    rel_path,
    rel_path[14:] AS file_name,
    replace(file_name, '.tmdl', '') AS table_name,
    regexp_matches(table_name, '^(LocalDateTable|DateTableTemplate)') AS technical,
    CASE
        WHEN table_name = 'ACTCDE' THEN 'DIMENSION'
        WHEN regexp_matches(lower(table_name), 'uso|flota|km|kilometro|puntualidad|ie') THEN 'HECHO'
        WHEN regexp_matches(lower(table_name), 'ruta|calendario|fecha|tipologia|concesionario|estacion')
            THEN 'DIMENSION'
        ELSE 'OTRO'
    END AS table_class
FROM model_files
WHERE regexp_full_match(rel_path, 'Model/tables/[^/]*\.tmdl')
