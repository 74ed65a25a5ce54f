WITH matched AS (
    SELECT DISTINCT
        *,
        [word FOR word IN ['uso', 'flota', 'km', 'kilometro', 'puntualidad', 'ie']
            IF contains(lower(table_name), word)][1] AS fact_word,
        [word FOR word IN ['ruta', 'calendario', 'fecha', 'tipologia', 'concesionario', 'estacion']
            IF contains(lower(table_name), word)][1] AS dimension_word
    FROM dict_tables
),
widths AS (SELECT area, model, table_name, count(DISTINCT column_name) AS width FROM dict_columns GROUP BY ALL)
SELECT
    area,
    model,
    table_name,
    table_class,
    CASE
        WHEN table_name = 'ACTCDE' THEN 'DIMENSION'
        WHEN fact_word IS NOT NULL THEN 'HECHO'
        WHEN dimension_word IS NOT NULL THEN 'DIMENSION'
        ELSE 'OTRO'
    END AS rule_class,
    if(table_name = 'ACTCDE', 'override', coalesce(fact_word, dimension_word)) AS matched_by,
    nullif(
        upper(regexp_replace(table_class, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), ''
    ) = rule_class AS agrees,
    coalesce(width, 0) AS n_columns
FROM matched LEFT JOIN widths USING (area, model, table_name)
